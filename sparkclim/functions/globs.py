"""Shell-style globs over full paths, as Java regular expressions, and path parts.

``*`` matches any characters including '/'; every other character is
literal and case matters. The whole path must match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_regex_text(pattern: str) -> str:
    """The anchored Java regular expression of one glob, as text. Literal
    runs are quoted with \\Q...\\E."""
    parts = [p.replace("\\E", "\\E\\\\E\\Q") for p in pattern.split("*")]
    return "^(?s)" + ".*".join("\\Q" + p + "\\E" for p in parts) + "$"


def base_name(path: Column) -> Column:
    """The last component of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)
