"""A layered Spark warehouse that turns raw film dumps into an audited star schema and analyses."""

from reelstrata.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
