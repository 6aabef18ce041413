"""Game clock of a history-log line.

The clock field is ``h:m:s.t`` followed by two arbitrary characters. Each part
is ASCII digits with an optional sign and optional surrounding white space;
no range is checked and ``t`` is read but does not count. A game second is 60
ticks, so ``ig_tick = h*216000 + m*3600 + s*60``; ``ig_date`` is ``h:m:s`` as
plain integers. Parts may have any length. A clock whose tick does not fit a
bigint is unreadable, as is one of another form; both give nulls.

The check is one regular expression; the numbers come from one split, since the
expression has already fixed where the separators are.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickledger.functions.numbers import WS

TICKS_PER_SECOND = 60
TICKS_PER_MINUTE = 60 * TICKS_PER_SECOND
TICKS_PER_HOUR = 60 * TICKS_PER_MINUTE

_PART = f"{WS}*[+-]?[0-9]+{WS}*"
CLOCK_RE = f"^{_PART}:{_PART}:{_PART}[.]{_PART}\\z"


# Parts of up to so many characters give a tick that fits a bigint.
_SHORT = 13


def _numbers(parts: Column, number_type: str) -> list[Column]:
    return [F.get(parts, i).try_cast(number_type) for i in range(3)]


def _long_tick(parts: Column) -> Column:
    """Game tick of parts of any length; null if it does not fit a bigint, though parts of it may not fit."""
    factors = (TICKS_PER_HOUR, TICKS_PER_MINUTE, TICKS_PER_SECOND)
    h, m, s = (F.try_multiply(p, F.lit(n).cast("decimal(6,0)")) for p, n in zip(_numbers(parts, "decimal(38,0)"), factors))
    return F.try_add(F.try_add(h, m), s).try_cast("bigint")


def _are_short(parts: Column) -> Column:
    """Nearly all clocks are short; they are worked out in whole numbers, which is much faster than in decimals."""
    return F.greatest(*(F.length(F.get(parts, i)) for i in range(3))) <= _SHORT


def clock_parts(clock_field: Column) -> Column:
    """array(h, m, s) as texts when the clock is readable, else null."""
    body = F.left(clock_field, F.length(clock_field) - F.lit(2))
    # A text is split at one character without a regular expression.
    parts = F.split(F.replace(body, F.lit("."), F.lit(":")), ":", -1)
    # Besides three numbers of one character at least, there are three separators.
    short = F.length(body) <= _SHORT + 6
    return F.when(F.coalesce(body.rlike(CLOCK_RE), F.lit(False)) & (short | _long_tick(parts).isNotNull()), parts)


def clock_of_parts(parts: Column) -> Column:
    """struct(ig_date string, ig_tick bigint) from clock_parts; nulls when unreadable."""
    h, m, s = _numbers(parts, "bigint")
    short_tick = F.try_add(F.try_add(F.try_multiply(h, F.lit(TICKS_PER_HOUR)), F.try_multiply(m, F.lit(TICKS_PER_MINUTE))), F.try_multiply(s, F.lit(TICKS_PER_SECOND)))

    def text(number_type: str) -> Column:
        return F.concat_ws(":", *(n.cast("string") for n in _numbers(parts, number_type)))

    return F.struct(
        F.when(_are_short(parts), text("bigint")).when(parts.isNotNull(), text("decimal(38,0)")).alias("ig_date"),
        F.when(_are_short(parts), short_tick).otherwise(_long_tick(parts)).alias("ig_tick"),
    )
