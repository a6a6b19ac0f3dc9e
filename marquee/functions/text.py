"""Free-text clean-up and parsing of money, dates and running times.

Every function maps a string column to a typed column with native Spark
expressions, so parsing runs inside whole-stage code generation on the
executors.  Unparseable text gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.patterns import (
    CITATION, DATE_FORM_FOUR, DATE_FORM_ONE, DATE_FORM_THREE, DATE_FORM_TWO,
    DURATION, LOOSE_MINUTES, MONEY_GROUP_FORM, MONEY_RANGE, MONEY_WORD_FORM,
    MONTH_NAMES, PLAIN_MINUTES, java_regex)

_MONEY = java_regex(f"(?:{MONEY_WORD_FORM}|{MONEY_GROUP_FORM})", ignore_case=True)
_BILLION_END = java_regex(r"billi?on$", ignore_case=True)
_MILLION_END = java_regex(r"milli?on$", ignore_case=True)
# Characters dropped before reading the amount: "$", group commas, blanks and
# the letters of the scale word.
_MONEY_NOISE = java_regex(r"[$,\sa-zA-Z]")


def matches(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Whether a Python-dialect ``pattern`` occurs anywhere in the text."""
    return text.rlike(java_regex(pattern, ignore_case=ignore_case))


def extract_groups(text: Column, pattern: str, groups: int,
                   ignore_case: bool = False) -> list[Column]:
    """The capture groups 1..``groups`` of the leftmost match of a
    Python-dialect ``pattern``; a group that did not take part (or matched
    nothing), and every group when there is no match, is null."""
    java = java_regex(pattern, ignore_case=ignore_case)
    return [F.nullif(F.regexp_extract(text, java, i), F.lit("")) for i in range(1, groups + 1)]


def collapse_money_range(text: Column) -> Column:
    """Replace a money range by its upper bound: '$10–12 million' becomes
    '$12 million'.  The match is greedy up to the last dash, so a trailing
    year span such as '(1990–91)' also consumes the amount."""
    return F.regexp_replace(text, java_regex(MONEY_RANGE), r"\$")


def strip_citations(text: Column) -> Column:
    """Remove footnote marks such as '[3]' with the white space after them."""
    return F.regexp_replace(text, java_regex(CITATION), "")


def has_money_word_form(text: Column) -> Column:
    """Whether the text contains '$N million/billion' (case-insensitive)."""
    return matches(text, MONEY_WORD_FORM, ignore_case=True)


def has_money_group_form(text: Column) -> Column:
    """Whether the text contains '$1,234,567' not followed by a scale word."""
    return matches(text, MONEY_GROUP_FORM, ignore_case=True)


def parse_money(text: Column) -> Column:
    """Dollars from free text, as DOUBLE.

    The leftmost '$N million', '$N billion' (also 'millon') or '$1,234,567'
    amount is taken; the word form is tried first at each position.  Word
    amounts are scaled by 10^6 or 10^9.  Digit groups lose '$' and commas and
    are read as a decimal number, so '$1.234' gives 1.234 and '$1.234.567'
    gives null.  Other currencies and bare numbers give null.
    """
    match = F.regexp_substr(text, F.lit(_MONEY))
    amount = (F.regexp_replace(match, _MONEY_NOISE, "")).try_cast("double")
    scale = (F.when(match.rlike(_BILLION_END), F.lit(1e9))
             .when(match.rlike(_MILLION_END), F.lit(1e6))
             .otherwise(F.lit(1.0)))
    return amount * scale


def clean_budget_text(text: Column) -> Column:
    """Budget text as the parser sees it: ranges collapsed, then footnote
    marks removed."""
    return strip_citations(collapse_money_range(text))


_MONTH_PREFIX = "^(" + "|".join(MONTH_NAMES) + ")"
# With ``all_days``, the full-date forms also accept days 1-9 ("July 4, 1997",
# "1997-07-04"), which the catalogue's own rules read as 1 January.
_ALL_DAYS_ONE = DATE_FORM_ONE.replace(r"\s[123]\d,", r"\s[0-3]?\d,")
_ALL_DAYS_TWO = DATE_FORM_TWO.replace(r".[123]\d", r".[0-3]\d")


def _date_patterns(all_days: bool) -> tuple[str, str, str]:
    one, two = (_ALL_DAYS_ONE, _ALL_DAYS_TWO) if all_days else (DATE_FORM_ONE, DATE_FORM_TWO)
    any_form = java_regex(f"(?:{one}|{two}|{DATE_FORM_THREE}|{DATE_FORM_FOUR})")
    return any_form, java_regex(f"^{two}$"), java_regex(r"\s([0-3]?\d),")


def parse_release_date(text: Column, all_days: bool = False) -> Column:
    """A DATE from free text; a missing month or day defaults to 1.

    The leftmost match of four forms is used, case-sensitively:
    'March 15, 2003' (days 10-39), '2003-03-15' (any separator), 'March 2003'
    and '2003'.  'July 4, 1997' therefore gives 1997-01-01, unless
    ``all_days`` also accepts days 1-9.  Impossible dates such as February 30
    give null.
    """
    any_form, numeric_form, day_of_words_form = _date_patterns(all_days)
    match = F.regexp_substr(text, F.lit(any_form))
    year = F.regexp_extract(match, "([0-9]{4})", 1)
    month_name = F.regexp_extract(match, _MONTH_PREFIX, 1)
    is_numeric_form = match.rlike(numeric_form)
    month = (F.when(month_name != "",
                    F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]),
                                     month_name).cast("string"))
             .when(is_numeric_form, F.substring(match, 6, 2))
             .otherwise(F.lit("1")))
    day_of_words = F.regexp_extract(match, day_of_words_form, 1)
    day = (F.when(day_of_words != "", day_of_words)
           .when(is_numeric_form, F.substring(match, 9, 2))
           .otherwise(F.lit("1")))
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    # Year 0 does not exist in the calendar dates are read in.
    return F.when(match.isNotNull() & (year != "0000"), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_running_time(text: Column, hour_forms: bool = True) -> Column:
    """Whole minutes (BIGINT) from free text.

    The leftmost match of 'H hours M' (any abbreviation of 'hours', minutes
    optional) or 'N m...' is used, the hour form first at each position:
    '102 min' gives 102, '1h 30m' 90 and '2 hours' 120.  Matching is
    case-sensitive, so '102 Minutes' gives null.  With ``hour_forms=False``
    a text whose leftmost match is an hour form gives null, and only minute
    counts are read.
    """
    hours, extra, minutes = extract_groups(text, DURATION, 3)
    from_hours = F.try_add(F.try_multiply(hours.try_cast("bigint"), F.lit(60).cast("bigint")),
                           F.coalesce(extra.try_cast("bigint"), F.lit(0).cast("bigint")))
    return (F.when(hours.isNotNull(), from_hours if hour_forms else F.lit(None).cast("bigint"))
            .when(minutes.isNotNull(), minutes.try_cast("bigint")))


def is_plain_minutes(text: Column) -> Column:
    """Whether the whole text is 'N minutes' (case-insensitive)."""
    return matches(text, PLAIN_MINUTES, ignore_case=True)


def is_loose_minutes(text: Column) -> Column:
    """Whether the text starts like a minute count: digits, blanks, 'm'."""
    return matches(text, LOOSE_MINUTES, ignore_case=True)
