"""Site rules shared by every job.

The rebuild and the refresh must agree on these values, so they live in one
frozen object that every job takes as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Page categories: a path starting with the prefix gets the label; the first
# matching prefix wins and anything else is 'other'.
DEFAULT_CATEGORY_RULES = (
    ("/category/east/", "east"),
    ("/category/west/", "west"),
    ("/category/north/", "north"),
)


@dataclass(frozen=True)
class SiteRules:
    """What the jobs need to know about the tracked website.

    host: the exact host name that counts as the site; no lower-casing, no
        port or www stripping.
    category_rules: ordered (path prefix, label) pairs.
    default_category: label for paths matching no rule.
    local_offset_hours: the site's local time as an offset from UTC, used
        wherever an event time is turned into a local date or hour.
    top_k: pages per day and category kept by the report, per ranking.
    """

    host: str = "site.example"
    category_rules: tuple[tuple[str, str], ...] = field(default=DEFAULT_CATEGORY_RULES)
    default_category: str = "other"
    local_offset_hours: int = 9
    top_k: int = 10

    @property
    def local_offset_us(self) -> int:
        return self.local_offset_hours * 3600 * 1_000_000


DEFAULT_RULES = SiteRules()
