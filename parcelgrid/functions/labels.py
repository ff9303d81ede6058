"""Land-class label handling as JVM-side Column expressions.

A raw label is valid when, after removing leading and trailing Unicode white
space, it is an optional sign followed by one or more decimal digits of any
script.  Its value is that integer, so ``'013'``, ``' 13 '`` and ``'０１３'`` all
give 13; numbers outside the ``int`` range are invalid.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INTEGER_FORM = r"(?U)^[+-]?\d+$"


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and the ASCII digit it stands for."""
    source, target = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if ch.isascii():
            continue
        digit = unicodedata.decimal(ch, None)
        if digit is not None:
            source.append(ch)
            target.append(str(digit))
    return "".join(source), "".join(target)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def ascii_digits(c: Column | str) -> Column:
    """Replace decimal digits of every script by ASCII digits."""
    source, target = _digit_table()
    return F.translate(_col(c), source, target)


def class_value(c: Column | str) -> Column:
    """Integer value of a raw land-class label, or null when it is not an integer."""
    trimmed = trim_space(c)
    return F.when(trimmed.rlike(_INTEGER_FORM), ascii_digits(trimmed).try_cast("int"))


def class_valid(c: Column | str) -> Column:
    """True when the label converts to an integer (never null)."""
    return F.coalesce(class_value(c).isNotNull(), F.lit(False))


def class_code(c: Column | str, on_error: str = "raise") -> Column:
    """Integer label as the export needs it.

    ``on_error="raise"`` fails the task on a label that is not an integer, as a
    strict export would; ``on_error="null"`` returns null instead.
    """
    value = class_value(c)
    if on_error == "null":
        return value
    if on_error != "raise":
        raise ValueError("on_error must be 'raise' or 'null'")
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("land-class label is not an integer: "),
                               F.coalesce(_col(c), F.lit("null"))))
    ).cast("int")


def label_problem(c: Column | str) -> Column:
    """Why a label is unusable: 'null', 'empty', 'not_integer', or null when valid."""
    raw = _col(c)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(trim_space(raw) == "", F.lit("empty"))
        .when(class_value(raw).isNull(), F.lit("not_integer"))
    )


def padded_code(value: Column | str) -> Column:
    """Decimal class code zero-padded to at least three digits (13 -> '013')."""
    v = _col(value).cast("long")
    digits = F.abs(v).cast("string")
    padded = F.when(F.length(digits) >= 3, digits).otherwise(F.lpad(digits, 3, "0"))
    return F.when(v < 0, F.concat(F.lit("-"), padded)).otherwise(padded)
