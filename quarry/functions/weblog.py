"""Column expressions for web access logs (Common Log Format).

The strict grammar accepts a line only when the whole line is
``client ident user [timestamp] "request" status size`` with a numeric size;
a ``-`` size, a trailing space or carriage return, or a referrer/agent suffix
rejects it.  Character classes are Java's ASCII classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict Common Log Format; groups: client, timestamp text, request, status, size.
STRICT_LOG_PATTERN = r'\A(\S+) \S+ \S+ \[([\w:/]+\s[+-]\d{4})\] "(.+?)" (\d{3}) (\d+)\z'

# Common or combined format with optional size and optional referrer/agent;
# groups: client, ident, user, timestamp text, request, status, size,
# referrer, agent.
LENIENT_LOG_PATTERN = (r'\A(\S+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(.*?)" (\d{3}) (\d+|-)'
                       r'(?: "([^"]*)" "([^"]*)")?[ \r]*\z')

# The lenient grammar with the leading space of its optional referrer/agent
# suffix captured (group 8), so that an absent suffix and empty quoted fields
# differ; it accepts exactly the same lines.
LENIENT_CAPTURE_PATTERN = (r'\A(\S+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(.*?)" (\d{3}) (\d+|-)'
                           r'(?:( )"([^"]*)" "([^"]*)")?[ \r]*\z')

# Timestamp layout of the log: day/English month abbreviation/year:time offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Separator of the groups of one match: a quote followed by a line break.
# No group of either grammar can contain it: the unquoted fields and the
# request never hold a line break, the timestamp and the quoted referrer and
# agent fields never hold a quote.
_GROUP_SEP = '"\n'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches(line, pattern: str = STRICT_LOG_PATTERN) -> Column:
    """True when the whole line matches; NULL lines count as not matching."""
    return F.coalesce(_col(line).rlike(pattern), F.lit(False))


def groups(line, pattern: str, n_groups: int) -> Column:
    """Array of the ``n_groups`` capture groups of one regex evaluation.

    Only meaningful for lines that match ``pattern``.  A single
    ``regexp_replace`` rewrites the line into its groups joined by a
    separator no group can contain, which is cheaper than one
    ``regexp_extract`` per group.
    """
    return split_groups(rewrite(line, pattern, n_groups))


def split_groups(rewritten) -> Column:
    """Array of the groups of a line produced by ``rewrite``."""
    return F.split(_col(rewritten), _GROUP_SEP, -1)


def rewrite(line, pattern: str, n_groups: int) -> Column:
    """The line rewritten into its groups when it matches ``pattern``, else unchanged.

    A rewritten line contains the separator, which no line matching the
    pattern can contain, so ``rewrite(line) != line`` holds exactly for
    matching lines.
    """
    replacement = _GROUP_SEP.join(f"${i}" for i in range(1, n_groups + 1))
    return F.regexp_replace(_col(line), pattern, replacement)


def parse_time(ts_raw) -> Column:
    """Instant of a log timestamp; NULL when the date is impossible."""
    return F.try_to_timestamp(_col(ts_raw), F.lit(LOG_TIME_FORMAT))


def to_bigint(text) -> Column:
    """Digits as BIGINT; NULL when empty or beyond 64 bits."""
    return _col(text).try_cast("bigint")


def first_token(ip) -> Column:
    """First maximal run of characters other than ``.``; NULL if there is none."""
    return F.nullif(F.regexp_extract(_col(ip), r"[^.]+", 0), F.lit(""))


def request_method(request) -> Column:
    """Request text before its first space, or the whole request."""
    return F.substring_index(_col(request), " ", 1)


def request_path(request) -> Column:
    """Text between the first and second space of the request.

    Runs to the end when there is no second space; NULL when the request has
    no space at all.
    """
    r = _col(request)
    return F.when(F.instr(r, " ") > 0,
                  F.substring_index(F.substring(r, F.instr(r, " ") + 1, 1 << 30), " ", 1))


def utc_hour(ts) -> Column:
    """Start of the UTC hour of an instant, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
