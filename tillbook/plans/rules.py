"""Cleaning rules that can be configured per shop."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tillbook.functions.dates import ORDER_DATE_FORMATS, SIGNUP_DATE_FORMATS
from tillbook.functions.statuses import STATUS_ALIASES


@dataclass(frozen=True)
class CleaningRules:
    """Accepted date formats, in order of precedence, and the aliases for each status.

    A format is Y, M and D in any order, joined by the same separator, such as ``D.M.Y``.
    """

    order_date_styles: Sequence[str] = ORDER_DATE_FORMATS
    signup_date_styles: Sequence[str] = SIGNUP_DATE_FORMATS
    status_spellings: Mapping[str, Sequence[str]] = field(
        default_factory=STATUS_ALIASES.copy
    )

    def __post_init__(self):
        if not self.order_date_styles or not self.signup_date_styles:
            raise ValueError("Orders and signups each need a date style")
        for date_format in (*self.order_date_styles, *self.signup_date_styles):
            if not re.fullmatch(r".(\W).\1.", date_format) or set(
                date_format[::2]
            ) != set("YMD"):
                raise ValueError(f"{date_format!r} is no date style")
        for status, aliases in self.status_spellings.items():
            if status not in STATUS_ALIASES:
                raise ValueError(
                    f"{status!r} is none of the statuses {', '.join(STATUS_ALIASES)}"
                )
            if isinstance(aliases, str) or any(
                alias != alias.strip().lower() for alias in aliases
            ):
                raise ValueError(
                    f"{status!r} needs a list of stripped, lower-case spellings"
                )

    @classmethod
    def from_toml(cls, text: str) -> "CleaningRules":
        """Parse rules from TOML. Omitted format lists and statuses keep their defaults."""
        settings = tomllib.loads(text)
        aliases = STATUS_ALIASES | settings.pop("status_spellings", {})
        return cls(status_spellings=aliases, **settings)


DEFAULT_CLEANING_RULES = CleaningRules()
