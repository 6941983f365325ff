"""Look up table cells by position without materializing colspans.

A row is a struct of cell `texts` and `spans`; `spans` is null if every cell spans one column. The
cost of a `colspan` therefore depends on its markup, not its value. A span that overflows 64 bits is
null: it covers all remaining positions, so later cells have no position. Arguments and return
values are SQL expression strings.
"""

# Size limit for an expanded list of cells, equivalent to about four million empty cells.
MAX_LIST_BYTES = 1 << 26


def cell_at(row: str, position: str) -> str:
    """Return the text at the zero-based column `position`, or null if the row is too short."""
    make_state = "named_struct('ahead', {}, 'passed', {})".format
    next_state = make_state("at.ahead - span", "at.passed + 1")
    found_state = make_state("-1L", "at.passed")
    cell_index = f"""aggregate({row}.spans, {make_state(position, 0)},
        (at, span) -> if(at.ahead >= span, {next_state}, {found_state}), at -> at.passed)"""
    is_direct_lookup = f"{row}.spans IS NULL OR {position} IS NULL"
    return f"get({row}.texts, if({is_direct_lookup}, try_cast({position} AS int), {cell_index}))"


def position_of(row: str, text: str) -> str:
    """Return the zero-based position of the first column equal to `text`, or null if not found."""
    index = f"(nullif(array_position({row}.texts, {text}), 0) - 1)"
    offset = f"aggregate(slice({row}.spans, 1, int{index}), 0L, (n, span) -> try_add(n, span))"
    return f"if({row}.spans IS NULL, {index}, {offset})"


def expand_spans(row: str) -> str:
    """Expand spans to one text per column, or null if the expansion exceeds `MAX_LIST_BYTES`."""
    map_cells = f"zip_with({row}.texts, {row}.spans, (text, span) -> {{}})".format
    n_bytes = f"aggregate({map_cells('double(span) * (octet_length(text) + 16)')}, 0D, (a, b) -> a + b)"
    return f"""CASE WHEN {row}.spans IS NULL THEN {row}.texts
        WHEN {n_bytes} <= {MAX_LIST_BYTES} THEN flatten({map_cells("array_repeat(text, int(span))")}) END"""
