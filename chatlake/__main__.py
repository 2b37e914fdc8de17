"""Run ``python -m chatlake``; see ``chatlake.cli``."""

from chatlake.cli import main

main()
