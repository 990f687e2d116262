"""Text expressions: labels, names, code comparison and number formatting.

All helpers return Column expressions made of built-in functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c) -> Column:
    """Text as compared with a constant: trailing spaces removed, upper case."""
    return F.upper(F.rtrim(_col(c)))


def matches_text(c, *values: str) -> Column:
    """True when the column equals one of ``values``, ignoring case and trailing spaces."""
    return norm_text(c).isin([v.rstrip().upper() for v in values])


def cut(c, n: int) -> Column:
    """The first ``n`` characters (code points) of a text; NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def spaced(c) -> Column:
    """The text followed by one space, or NULL when the text is NULL."""
    return F.concat(_col(c), F.lit(" "))


def short_label(year="model_year", make="make", model="model", description="description") -> Column:
    """``year make model `` then the description cut to 80 characters; NULL parts vanish."""
    return F.concat_ws("", spaced(year), spaced(make), spaced(model), cut(description, 80))


def long_label(year="model_year", make="make", model="model", description="description") -> Column:
    """``year make model description `` cut to 120 characters; NULL parts vanish."""
    return cut(F.concat_ws("", spaced(year), spaced(make), spaced(model), spaced(description)), 120)


def description_first_label(year="model_year", make="make", model="model",
                            description="description") -> Column:
    """``description make model year `` with NULL parts dropped."""
    return F.concat_ws("", spaced(description), spaced(make), spaced(model), spaced(year))


def person_name(first, last, style: str = "spaced") -> Column:
    """A person's display name.

    ``strict``: ``first last``, NULL when either part is NULL.
    ``spaced``: ``first last`` with a NULL part read as empty.
    ``joined``: first and last run together, a NULL part read as empty.
    """
    first, last = _col(first), _col(last)
    if style == "strict":
        return F.concat(first, F.lit(" "), last)
    if style == "spaced":
        return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
    if style == "joined":
        return F.concat(F.coalesce(first, F.lit("")), F.coalesce(last, F.lit("")))
    raise ValueError(f"unknown name style {style!r}")


def decimal_text(c, scale: int = 2) -> Column:
    """A number as plain text with ``scale`` decimals, rounded half up.

    Goes through a decimal so that large or small values never print in
    scientific notation; NULL stays NULL.
    """
    return _col(c).cast(f"decimal(38,{scale})").cast("string")
