"""SQL expression builders for map algebra on individual cells and on a tile's band arrays.

No-data is always represented as null, so it propagates through arithmetic and is ignored by aggregates.
"""

import ast
from collections.abc import Callable, Sequence

from verdigrid.functions.sql import double_literal

# Vegetation classes and the thresholds between them, in units of NDVI * 100.
VEGETATION_CLASSES = ("low", "medium", "high")
VEGETATION_THRESHOLDS = (20.0, 40.0)

_OPERATORS = {
    ast.Add: "({} + {})",
    ast.Sub: "({} - {})",
    ast.Mult: "({} * {})",
    ast.Div: "try_divide({}, {})",
    ast.Pow: "pow({}, {})",
}
_FUNCTIONS = ("abs", "sqrt", "exp", "ln")


def ndvi(red: str, nir: str) -> str:
    """Compute a cell's NDVI, or null if either band is null or the bands sum to 0."""
    return f"try_divide(double({nir}) - {red}, double({nir}) + {red})"


def ndvi_percent(red: str, nir: str) -> str:
    """Compute NDVI * 100, scaling before the division so that whole percentages are exact."""
    return f"try_divide((double({nir}) - {red}) * 100, double({nir}) + {red})"


def classify_vegetation(
    value: str, thresholds: Sequence[float] = VEGETATION_THRESHOLDS
) -> str:
    """Classify a value as 'low', 'medium' or 'high'. Lower bounds are inclusive, and null stays null."""
    if len(thresholds) != len(VEGETATION_CLASSES) - 1:
        raise ValueError(
            f"Three vegetation classes need two edges, not {list(thresholds)}"
        )
    cases = (
        f"WHEN {condition} THEN '{name}'"
        for condition, name in zip(
            build_bin_conditions(value, thresholds), VEGETATION_CLASSES
        )
    )
    return f"CASE {' '.join(cases)} END"


def build_bin_conditions(value: str, edges: Sequence[float]) -> list[str]:
    """Build one condition per histogram bin, including the open-ended first and last bins."""
    if not edges or list(edges) != sorted(edges):
        raise ValueError(
            f"Bin edges must be given in rising order, not as {list(edges)}"
        )
    bounds = [double_literal(edge) for edge in edges]
    inner_bins = [
        f"{value} >= {low} AND {value} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [f"{value} < {bounds[0]}", *inner_bins, f"{value} >= {bounds[-1]}"]


def map_bands(formula: Callable[..., str], *bands: str) -> str:
    """Apply ``formula``, which takes one cell expression per band, to every cell of a tile."""
    if len(bands) == 1:
        return f"transform({bands[0]}, _a -> {formula('_a')})"
    if len(bands) == 2:
        return f"zip_with({bands[0]}, {bands[1]}, (_a, _b) -> {formula('_a', '_b')})"
    return f"transform(arrays_zip({', '.join(bands)}), _c -> {formula(*(f'_c.{band}' for band in bands))})"


def slice_band(band: str, start: str, length: str) -> str:
    """Slice a band from the zero-based index ``start``. Avoids ``slice``, which copies the whole band inside a lambda."""
    return f"transform(sequence({start}, {start} + {length} - 1), _i -> {band}[_i])"


def any_valid(*cells: str) -> str:
    """Check whether at least one cell is non-null."""
    return f"({' OR '.join(f'{cell} IS NOT NULL' for cell in cells)})"


def all_valid(*cells: str) -> str:
    """Check whether all cells are non-null."""
    return f"({' AND '.join(f'{cell} IS NOT NULL' for cell in cells)})"


def count_valid_cells(*bands: str) -> str:
    """Count the cells in a tile that are non-null in at least one of ``bands``."""
    coalesced = bands[0]
    for band in bands[1:]:
        coalesced = f"zip_with({coalesced}, {band}, (_a, _b) -> coalesce(_a, _b))"
    return f"array_size(array_compact({coalesced}))"


def sum_valid_cells(band: str) -> str:
    """Sum a band's non-null values in a tile, returning null if there are none."""
    return (
        f"aggregate({band}, double(NULL), (_sum, _a) -> coalesce(_sum + _a, _sum, _a))"
    )


def tile_mean(band: str) -> str:
    """Compute the mean of all cells in a tile, or null if any cell is no-data."""
    return f"aggregate({band}, 0D, (_sum, _a) -> _sum + _a) / size({band})"


def compile_band_math(formula: str, bands: Sequence[str]) -> str:
    """Compile a formula such as ``(green - nir) / (green + nir)`` to SQL that applies it to every cell of a tile.

    Formulas may use band names, numbers, ``+ - * / **`` and ``abs``, ``sqrt``, ``exp``, ``ln``.
    Division by zero and non-finite results produce no-data.
    """
    tree = ast.parse(formula.strip(), mode="eval").body
    names = {node.id for node in ast.walk(tree) if isinstance(node, ast.Name)}
    used_bands = [band for band in bands if band in names]
    if not used_bands:
        raise ValueError(
            f"The formula {formula!r} uses none of the bands {list(bands)}"
        )
    results = map_bands(
        lambda *cells: _ast_to_sql(tree, dict(zip(used_bands, cells))), *used_bands
    )
    return f"transform({results}, _r -> IF(abs(_r) < double('inf'), _r, NULL))"


def _ast_to_sql(node: ast.expr, cell_exprs: dict[str, str]) -> str:
    match node:
        case ast.Name(id=name) if name in cell_exprs:
            return f"double({cell_exprs[name]})"
        case ast.Constant(value=int() | float() as number):
            return double_literal(number)
        case ast.UnaryOp(op=ast.USub(), operand=operand):
            return f"negative({_ast_to_sql(operand, cell_exprs)})"
        case ast.BinOp(left=left, op=operator, right=right) if (
            type(operator) in _OPERATORS
        ):
            return _OPERATORS[type(operator)].format(
                _ast_to_sql(left, cell_exprs), _ast_to_sql(right, cell_exprs)
            )
        case ast.Call(func=ast.Name(id=name), args=[argument], keywords=[]) if (
            name in _FUNCTIONS
        ):
            return f"{name}({_ast_to_sql(argument, cell_exprs)})"
    raise ValueError(
        f"{ast.unparse(node)!r} isn't a band, a number or supported arithmetic"
    )
