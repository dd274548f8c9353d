"""Per-row text rules as built-in Spark expressions (no Python per row).

Every function takes and returns a ``Column``; the job modules apply them to tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link rules of the export clean-up: a word boundary, a scheme, "://", then URL
# characters ending in one that may close a link. The greedy variant also admits the
# space, so it swallows the prose after a link.
LINK_STRICT = r"\b(https?|ftp|file)://[-A-Za-z0-9+&@#/%?=~_|!:,.;]*[-A-Za-z0-9+&@#/%=~_|]"
LINK_GREEDY = r"\b(https?|ftp|file)://[-A-Za-z0-9+&@#/%?=~_|!:,.; ]*[-A-Za-z0-9+&@#/%=~_|]"

# The 32 ASCII punctuation characters, as a regex class.
ASCII_PUNCT = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""

BOM = "\ufeff"


def link_pattern(mode: str = "strict") -> str:
    if mode == "strict":
        return LINK_STRICT
    if mode == "greedy":
        return LINK_GREEDY
    raise ValueError(f"unknown link mode {mode!r}; use 'strict' or 'greedy'")


def trailing_digits(source: Column) -> Column:
    """The run of ASCII digits that ends the value; NULL when it does not end in one."""
    return F.regexp_substr(source, F.lit(r"[0-9]+\z"))


def first_link(text: Column, mode: str = "strict") -> Column:
    """The first link of the text, NULL when there is none."""
    return F.regexp_substr(text, F.lit(link_pattern(mode)))


def strip_links(text: Column, mode: str = "strict") -> Column:
    """The text with every link deleted and nothing trimmed; NULL stays NULL."""
    return F.regexp_replace(text, F.lit(link_pattern(mode)), F.lit(""))


def split_spaces(text: Column) -> Column:
    """Split on single space characters, keeping empty pieces."""
    return F.split(text, " ", -1)


def mask_mentions_links(text: Column, flatten_lines: bool = False) -> Column:
    """Pieces starting with '@' (longer than one character) become '@user', pieces
    starting with 'http' become 'http'; the space count is unchanged. With
    ``flatten_lines`` every line break first becomes a space, so words after a break are
    masked too."""
    if flatten_lines:
        text = F.regexp_replace(text, F.lit("\r\n|\r|\n"), F.lit(" "))

    def piece(p: Column) -> Column:
        return (
            F.when(F.startswith(p, F.lit("@")) & (F.length(p) > 1), F.lit("@user"))
            .when(F.startswith(p, F.lit("http")), F.lit("http"))
            .otherwise(p)
        )

    return F.array_join(F.transform(split_spaces(text), piece), " ")


def alnum_tokens(text: Column) -> Column:
    """Space-split pieces with everything but ASCII letters and digits removed."""
    return split_spaces(F.regexp_replace(text, F.lit("[^A-Za-z0-9 ]+"), F.lit("")))


def normalize_tokens(text: Column) -> Column:
    """Lower-case, delete ASCII punctuation, split on single spaces keeping empty pieces."""
    return split_spaces(F.regexp_replace(F.lower(text), F.lit(ASCII_PUNCT), F.lit("")))


def remove_words(tokens: Column, words: list[str]) -> Column:
    """Drop tokens equal to one of ``words``; order and repeats of the rest stay."""
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def letter_runs(text: Column) -> Column:
    """Model tokens: every maximal run of ASCII letters a-z in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), 0)


def strip_bom_and_cr(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(F.startswith(line, F.lit(BOM)), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.when(
        F.endswith(no_bom, F.lit("\r")), no_bom.substr(F.lit(1), F.length(no_bom) - 1)
    ).otherwise(no_bom)


def digit_sort_key(digits: Column) -> Column:
    """Sorts digit strings numerically: by significant length, then text, then raw text."""
    stripped = F.regexp_replace(digits, F.lit("^0+"), F.lit(""))
    return F.struct(F.length(stripped).alias("len"), stripped.alias("digits"), digits.alias("raw"))


def last_path_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)
