"""Text fragments for the DuckDB statements that state what queries return.

The statements run over the input tables registered as views under
their own names. Column lists are generated from the layout, so they stay
in step with the operators.
"""

from __future__ import annotations

from wideframe.layout import ATMOS, Layout


def quoted(names: list[str]) -> str:
    return ", ".join(f'"{n}"' for n in names)


def variables_values(layout: Layout = ATMOS) -> str:
    """``(VALUES ...)`` of ``(idx, role, pos, name)`` for every variable."""
    rows = ", ".join(
        f"({i}, '{r}', {p}, '{n}')" for i, (r, p, n) in enumerate(layout.variables())
    )
    return f"(VALUES {rows}) AS vars(idx, role, pos, name)"


def distinct_samples(table: str = "atmos_samples", layout: Layout = ATMOS) -> str:
    """One row per sample id (copies are identical)."""
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY {layout.id_col} ORDER BY {layout.id_col}) = 1)"
    )


def cells(source: str, keep: list[str], layout: Layout = ATMOS) -> str:
    """Long ``(*keep, name, v)`` rows with NaN turned into NULL, NULL cells kept."""
    cols = quoted(layout.features + layout.targets)
    k = ", ".join(keep)
    sel = f"{k}, " if keep else ""
    return (
        f"(SELECT {sel}name, CASE WHEN isnan(value) THEN NULL ELSE value END AS v "
        f"FROM {source} AS src UNPIVOT INCLUDE NULLS (value FOR name IN ({cols})))"
    )


def array_of(names: list[str], prefix: str = "") -> str:
    """``[a, b, ...]`` list expression of double columns."""
    return "[" + ", ".join(f'{prefix}"{n}"::DOUBLE' for n in names) + "]"


def target_positions(layout: Layout = ATMOS) -> str:
    """``(VALUES ...)`` of ``(pos, name)`` for every target."""
    rows = ", ".join(f"({p}, '{n}')" for p, n in enumerate(layout.targets))
    return f"(VALUES {rows}) AS tp(pos, name)"


def prediction_ctes(layout: Layout = ATMOS) -> str:
    """CTEs ``s`` (distinct samples with ``y``), ``j`` (predictions joined to them),
    ``e`` (one row per joined row with a ``y_hat`` and target: ``pos, y, yh``,
    NaN as NULL) and ``ts`` (target ``pos, mean, s, mn, mx`` over distinct samples)."""
    n = layout.n_targets
    return f"""
s AS (
  SELECT DISTINCT ON (sample_id) sample_id, grid_col, sim_time, {array_of(layout.targets)} AS y
  FROM atmos_samples
), j AS (
  SELECT p.model_id, p.sample_id, s.grid_col, s.sim_time, p.y_hat, s.y
  FROM val_predictions p JOIN s USING (sample_id)
), e AS (
  SELECT model_id, sample_id, grid_col, i - 1 AS pos,
         CASE WHEN isnan(y[i]) THEN NULL ELSE y[i] END AS y,
         CASE WHEN isnan(y_hat[i]) THEN NULL ELSE y_hat[i] END AS yh
  FROM j CROSS JOIN range(1, {n + 1}) r(i) WHERE y_hat IS NOT NULL
), tc AS (
  SELECT name, CASE WHEN isnan(value) THEN NULL ELSE value END AS v
  FROM (SELECT * FROM atmos_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1) src
  UNPIVOT INCLUDE NULLS (value FOR name IN ({quoted(layout.targets)}))
), ts AS (
  SELECT tp.pos, avg(v) AS mean, min(v) AS mn, max(v) AS mx,
         CASE WHEN stddev_samp(v) IS NULL OR stddev_samp(v) = 0 OR min(v) = max(v) THEN 1.0
              ELSE stddev_samp(v) END AS s
  FROM tc JOIN {target_positions(layout)} ON tc.name = tp.name GROUP BY tp.pos
)"""
