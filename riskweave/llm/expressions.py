"""Column expressions for text processing. All run natively in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_remove,
    btrim,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a named column into a lambda, where it would be recomputed for every
    array element. Binding it to a lambda variable prevents that.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE_CHARS))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space. Single spaces, the common case, are skipped."""
    return regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")


def split_words(text: Column) -> Column:
    return array_remove(split(text, f"{WHITESPACE_PATTERN}+"), "")


def split_lines(text: Column) -> Column:
    """Split ``text`` on newlines. An empty string yields one empty line."""
    return split(text, "\n")


def indices_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the items that satisfy ``predicate``."""
    return array_compact(
        transform(items, lambda item, index: when(predicate(item), index))
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. A null array removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
