"""Source feed definitions: schemas and cleaning rules."""

from carestrata.feeds.medicare import MEDICARE
from carestrata.feeds.provider import PROVIDER
from carestrata.feeds.readmission import READMISSION
from carestrata.feeds.spec import Derived, Feed, Field

FEEDS = (READMISSION, PROVIDER, MEDICARE)

__all__ = ["FEEDS", "MEDICARE", "PROVIDER", "READMISSION", "Derived", "Feed", "Field"]
