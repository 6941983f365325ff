"""Extract tables, rows and cells from HTML. Tables must be closed and not nested.

A single normalization pass removes all markup except table, row and cell tags, and strips their
attributes; a cell that spans 3 columns becomes `<td=3>`. This keeps the downstream patterns simple,
and only rows that contain a colspan or an entity need per-cell processing.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatewright.functions.text import WHITE_SPACE, trim_space

# All repeated groups use possessive quantifiers to avoid a stack overflow in the regex engine.
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_QUOTED}?+)*+"
_TAG_NAME_END = r"(?=[\s/>])"
_TABLE_TAG = rf"/?t(?:able|[rdh]){_TAG_NAME_END}"
_NOT_COLSPAN = rf"[\s/]*+(?!colspan\s*=)[^\s/=>]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
_COLSPAN = rf"""(?:{_NOT_COLSPAN})*+[\s/]*+colspan\s*(=)\s*["']?\s*([0-9]++)"""
_MARKUP = (
    # Skip row and cell tags without attributes: they are the most common and need no change.
    r"<(?!/?t[dhr]>)(?is:"
    # A comment.
    r"!--.*?(?:-->|\z)"
    # A script or style element, including its content.
    rf"|(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z)"
    # A table tag. Look ahead before capturing "<", because Java keeps that capture on backtracking.
    rf"|(?={_TABLE_TAG})(?<=(<))({_TABLE_TAG})(?:{_COLSPAN})?+{_ATTRIBUTES}(>)"
    # Any other tag.
    rf"|[/!?]?[a-z]{_ATTRIBUTES}(?:>|\z))"
)
# These groups are captured only for table tags: "<", the tag name, "=" and the colspan if any, ">".
_MARKUP_REPLACEMENT = "$2$3$4$5$6"
_SPAN = "(?:=[0-9]++)?+"
# Spark's size limit for a single row.
_MAX_ROW_BYTES = 2**31

# Latin-1 entities are valid without a semicolon. They are also the most common, so they go first
# because Spark map lookups are linear scans.
_BARE_ENTITIES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_NAMED_ENTITIES = json.dumps(
    {
        f"&{name}": html5[name]
        for name in sorted(html5, key=lambda n: n.rstrip(";") not in html5)
    }
)
_ENTITY_OR_TEXT = rf"[^&]+|&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+;|{'|'.join(_BARE_ENTITIES)})?"
# HTML interprets numeric entities from 128 to 159 as Windows-1252.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(
    c.encode("latin-1").decode("cp1252", "ignore") or c for c in _C1_CONTROLS
)


def normalize_markup(html: Column | str) -> Column:
    """Reduce HTML to text and table, row and cell tags, removing comments, scripts and styles."""
    # An opening tag also ends the previous cell, and dropping `</td>` is cheaper than matching it.
    compact_html = F.replace(html, F.lit("</td><td>"), F.lit("<td>"))
    return F.replace(
        F.regexp_replace(compact_html, _MARKUP, _MARKUP_REPLACEMENT),
        F.lit("\r\n"),
        F.lit("\n"),
    )


def extract_tables(markup: Column | str) -> Column:
    """Extract the content of each table from `normalize_markup` output, in document order."""
    return _extract_tag_contents(markup, "table")


def has_unclosed_table(markup: Column | str) -> Column:
    """Check `normalize_markup` output for an unclosed table, ignoring unmatched closing tags."""
    tags = F.regexp_extract_all(markup, F.lit(f"<(/?)(?i:table){_SPAN}>"), 1)

    def update_depth(depth: Column, slash: Column) -> Column:
        return F.when(slash == "", depth + 1).otherwise(F.greatest(depth - 1, F.lit(0)))

    return F.aggregate(tags, F.lit(0), update_depth) > 0


def extract_rows(table: Column | str) -> Column:
    """Extract each row's content from an `extract_tables` table, including headers and footers."""
    return _extract_tag_contents(table, "tr")


def extract_cells(row: Column) -> Column:
    """Extract the cleaned text of a row's `th` and `td` cells, repeating each `colspan` times.

    Raises an error if an expanded span would exceed Spark's row size limit.
    """

    def expand_cell(text: Column, span: Column) -> Column:
        count = F.greatest(F.concat(F.lit("0"), span).cast("double"), F.lit(1))
        size_error = F.raise_error(
            F.format_string("A colspan of %s cannot be built.", span)
        )
        within_limit = count * (F.octet_length(text) + 16) < _MAX_ROW_BYTES
        return F.array_repeat(
            text, F.when(within_limit, count.cast("int")).otherwise(size_error)
        )

    texts = _extract_cell_texts(row, "[tT][dhDH]")
    expanded = F.flatten(F.zip_with(texts, _extract_colspans(row), expand_cell))
    return _decode_entities(row, F.when(row.contains("="), expanded).otherwise(texts))


def row_spans(row: Column) -> Column:
    """Return a row's `th` and `td` cells as a `texts` and `spans` struct for `functions.spans`."""

    def parse_colspan(digits: Column) -> Column:
        count = F.concat(F.lit("0"), digits).try_cast("long")
        return F.when(count == 0, 1).otherwise(count)

    spans = F.when(
        row.contains("="), F.transform(_extract_colspans(row), parse_colspan)
    )
    texts = _decode_entities(row, _extract_cell_texts(row, "[tT][dhDH]"))
    return F.struct(texts.alias("texts"), spans.alias("spans"))


def row_data_cells(row: Column) -> Column:
    """Extract the cleaned text of a row's `td` cells without expanding colspans."""
    return _decode_entities(row, _extract_cell_texts(row, "[tT][dD]"))


def is_header_row(row: Column) -> Column:
    """Check whether a row has at least one cell and only `th` cells."""
    return ~row.rlike("<[tT][dD][=>]") & row.rlike("<[tT][hH][=>]")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass: `&amp;lt;` becomes `&lt;`."""
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string, string>")

    def decode_token(token: Column) -> Column:
        return (
            F.when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(
                token.startswith("&"),
                F.coalesce(F.try_element_at(entity_map, token), token),
            )
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0)
    return F.array_join(F.transform(tokens, decode_token), "")


def _extract_tag_contents(markup: Column | str, tag: str) -> Column:
    """Extract the content of each `tag` element.

    Splitting on the gaps between elements is much faster than matching their content. A temporary
    sentinel element is appended so that the last closing tag also starts a delimiter.
    """
    parts = F.split(
        F.concat(markup, F.lit(f"<{tag}><last>")),
        f"<(?is:(?:/{tag}>.*?<)?{tag}){_SPAN}>",
    )
    return F.array_remove(F.slice(parts, 2, 1 << 30), "<last>")


def _extract_cell_texts(row: Column, tag: str) -> Column:
    """Extract and trim the text of all matching cells in one regex pass."""
    text_pattern = rf"{WHITE_SPACE}*+(|.*?[^{WHITE_SPACE}]){WHITE_SPACE}*+"
    cell_pattern = rf"(?s)<{tag}[=0-9]*+>{text_pattern}(?=</?[tT][dhDH][=>]|\z)"
    return F.regexp_extract_all(row, F.lit(cell_pattern), 1)


def _extract_colspans(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit("<[tT][dhDH]=?([0-9]*)>"), 1)


def _decode_entities(row: Column, texts: Column) -> Column:
    def decode_cell(text: Column) -> Column:
        return F.when(text.contains("&"), trim_space(decode_entities(text))).otherwise(
            text
        )

    return F.when(row.contains("&"), F.transform(texts, decode_cell)).otherwise(texts)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, "&#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    base = F.when(entity.rlike("[xX]"), 16).otherwise(10)
    code = F.lpad(F.call_function("conv", digits, base, F.lit(16)), 8, "0")
    # Map zero, surrogates and out-of-range code points to the replacement character (U+FFFD).
    valid_code = F.regexp_replace(
        code, r"\A(?:0{8}|0000D[89A-F]..|(?!000|0010).{8})\z", "0000FFFD"
    )
    return F.translate(
        F.decode(F.unhex(valid_code), "UTF-32"), _C1_CONTROLS, _WINDOWS_1252
    )
