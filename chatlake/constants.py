"""Values the chat service defines; results depend on them being exact."""

# Chat types as the service labels them: a chat message and a donation message.
CHAT = "채팅"
DONATION = "후원"

# Display name given to donations whose uid is the anonymous marker below.
ANONYMOUS_DONOR = "익명의 후원자"
ANONYMOUS_UID = "anonymous"

# Chat-socket command codes that carry messages.
CMD_CHAT = 93101
CMD_DONATION = 93102

# Dashboard defaults: five closed five-minute windows, newest 100 search hits,
# labels shown in Korean local time.
WINDOW_MINUTES = 5
WINDOW_COUNT = 5
SEARCH_LIMIT = 100
LOCAL_TZ = "Asia/Seoul"
LOCAL_LABEL_FORMAT = "MM-dd HH:mm"
TRANSCRIPT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Catalog and sharding defaults: channels need 5,000 followers to be collected,
# and the collectors run as ten shards of at most 100 channels each.
MIN_FOLLOWERS = 5000
SHARD_COUNT = 10
WORKLIST_CAP = 100

# Relay record ids pack the topic partition above a 48-bit offset.
ID_PARTITION_SHIFT = 48

# Table names of the chat database.
CHAT_TABLES = (
    "chat_messages",
    "chat_records",
    "chat_frames",
    "live_pages",
    "follower_pages",
    "channel_catalog",
)
