"""The ``cabclock`` CLI: one subcommand per job, plus ``report`` for running reports."""

from cabclock.cli.app import main

__all__ = ["main"]
