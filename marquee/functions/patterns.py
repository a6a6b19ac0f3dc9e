"""Text formats accepted by the free-text parsers.

The patterns are written in Python's ``re`` dialect, the notation the
catalogue's cleaning rules are specified in.  Spark evaluates regular
expressions with ``java.util.regex``, whose defaults differ in three ways that
change results on real text:

* Python's ``\\s`` matches any Unicode white space (a no-break space
  included); Java's matches ASCII blanks only.
* Python's ``.`` excludes only the line feed; Java's also excludes ``\\r``,
  ``\\u0085``, ``\\u2028`` and ``\\u2029``.  Java's ``$`` likewise treats
  those as line ends.
* Python's ``re.IGNORECASE`` folds Unicode letters; Java's ``(?i)`` folds
  ASCII only.

:func:`java_regex` rewrites a pattern so Java gives Python's answer: ``\\s``
becomes the Unicode ``White_Space`` property, ``\\d`` stays an ASCII digit, and
the ``d`` (Unix lines) flag makes ``.`` and ``$`` treat only ``\\n`` as a line
end.
"""

from __future__ import annotations

# Film-database id inside a link: "tt" and seven digits.
IMDB_ID = r"tt\d{7}"

# Money written with a scale word: "$12.5 million", "$2 billion", "$5 millon".
MONEY_WORD_FORM = r"\$\s*\d+\.?\d*\s*[mb]illi?on"

# Money written with digit groups: "$1,234,567" (dots also count as group
# separators), unless a scale word follows.
MONEY_GROUP_FORM = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"

# A money range: from a dollar sign to the last hyphen, em dash or en dash
# that is not followed by a lower-case letter.  Replaced by "$", it keeps the
# upper bound of "$10-12 million".
MONEY_RANGE = r"\$.*[-—–](?![a-z])"

# Footnote marks such as "[3]" and the white space after them.
CITATION = r"\[\d+\]\s*"

# The twelve English month names, capitalised, as the date forms expect them.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
_MONTHS = "(?:" + "|".join(MONTH_NAMES) + ")"

# Release date forms, tried in this order at each position of the text:
# "March 15, 2003" (days 10-39 only), "2003-03-15" (any separator),
# "March 2003" and a bare year.
DATE_FORM_ONE = _MONTHS + r"\s[123]\d,\s\d{4}"
DATE_FORM_TWO = r"\d{4}.[01]\d.[123]\d"
DATE_FORM_THREE = _MONTHS + r"\s\d{4}"
DATE_FORM_FOUR = r"\d{4}"

# Running times: hours with optional minutes ("1 hour 30", "1h 30m", "2 hours")
# or a minute count ("102 min").  Groups: hours, minutes after hours, minutes.
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# Running-time texts that are exactly a minute count, and those that merely
# start like one.
PLAIN_MINUTES = r"^\d*\s*minutes$"
LOOSE_MINUTES = r"^\d*\s*m"

_WHITE_SPACE = r"\p{IsWhite_Space}"
_ASCII_DIGIT = "0-9"


def java_regex(pattern: str, ignore_case: bool = False) -> str:
    """Translate a Python-dialect pattern into an equivalent Java pattern."""
    out = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "s":
                out.append(_WHITE_SPACE if in_class else "[" + _WHITE_SPACE + "]")
            elif nxt == "d":
                out.append(_ASCII_DIGIT if in_class else "[" + _ASCII_DIGIT + "]")
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    flags = "(?iud)" if ignore_case else "(?d)"
    return flags + "".join(out)
