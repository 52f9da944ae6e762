"""Row-local reshapes of packed samples: level rows, Gaussian-bump
expansion, target re-assembly and the published moisture rule.

All of these are projections or generators inside one stage: no shuffle,
and every expression is built as one SQL string so a wide layout costs one
call into the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideframe.layout import ATMOS, Layout
from wideframe.sources.tables import valid

# Gaussian-bump expansion: eight centres evenly spaced on [-2, 2], width 4/7.
RBF_CENTRES = 8
RBF_LOW = -2.0
RBF_HIGH = 2.0

# Published cloud-liquid rule: at levels 12 to 29 the cloud-liquid tendency
# is minus the cloud-liquid state divided by 1200 seconds.
MOISTURE_LEVELS = range(12, 30)
MOISTURE_STATE = "state_q0002"
MOISTURE_TARGET = "ptend_q0002"
MOISTURE_TIMESCALE = 1200.0


def _channels(layout: Layout) -> list[tuple[int, bool]]:
    """``(offset, is_profile)`` of every level channel in order."""
    profiles = [layout.offset("feature", p) for p in layout.profiles("feature")]
    scalars = [layout.offset("feature", s) for s in layout.scalars("feature")]
    return [(o, True) for o in profiles] + [(o, False) for o in scalars]


def levels_view(packed: DataFrame, layout: Layout = ATMOS, col: str = "x") -> DataFrame:
    """``id, level, c0 .. c{C-1}`` with one row per sample and level.

    ``packed`` holds the features as an array ``col``. Channel ``c`` is a
    profile's value at the level, or a scalar repeated on every level.
    """
    chans = _channels(layout)
    fields = ", ".join(
        f"'c{i}', {col}[{o} + l]" if prof else f"'c{i}', {col}[{o}]"
        for i, (o, prof) in enumerate(chans)
    )
    gen = f"inline(transform(sequence(0, {layout.levels - 1}), l -> named_struct('level', l, {fields})))"
    return packed.select(layout.id_col, F.expr(gen))


def target_level_channels(layout: Layout = ATMOS) -> int:
    """Channels of a level row of targets: one per profile plus one per scalar."""
    return len(layout.profiles("target")) + len(layout.scalars("target"))


def levels_to_targets(level_rows: DataFrame, layout: Layout = ATMOS, order: str = "variable") -> DataFrame:
    """Collapse level rows ``id, level, c0 ..`` back into one target array per sample.

    Profile channels are laid out level by level; scalar channels are
    averaged over levels. ``order='variable'`` gives ``y[L p + l]``
    (the table's column order); ``order='level'`` gives ``y[P l + p]``.
    The level rows of a sample are gathered by a hash aggregate on the id.
    """
    n_prof = len(layout.profiles("target"))
    n_chan = target_level_channels(layout)
    g = level_rows.groupBy(layout.id_col).agg(
        F.array_sort(
            F.collect_list(F.struct("level", F.array(*[F.col(f"c{c}") for c in range(n_chan)]).alias("v")))
        ).alias("rows"),
        *[F.avg(F.col(f"c{n_prof + k}")).alias(f"s{k}") for k in range(n_chan - n_prof)],
    )
    if order == "variable":
        # One-element array: binds the sorted rows once instead of sorting them for every profile.
        by_profile = f"flatten(transform(sequence(0, {n_prof - 1}), p -> transform(r, x -> x.v[p])))"
        prof = F.expr(f"transform(array(rows), r -> {by_profile})[0]")
    elif order == "level":
        prof = F.expr(f"flatten(transform(rows, x -> slice(x.v, 1, {n_prof})))")
    else:
        raise ValueError("order must be 'variable' or 'level'")
    scal = F.array(*[F.col(f"s{k}") for k in range(n_chan - n_prof)])
    return g.select(layout.id_col, F.concat(prof, scal).alias("y"))


def rbf_grid(n: int = RBF_CENTRES, low: float = RBF_LOW, high: float = RBF_HIGH) -> tuple[list[float], float]:
    """Centres ``low + (high - low) k / (n - 1)`` and the width (the spacing)."""
    step = (high - low) / (n - 1)
    return [low + step * k for k in range(n)], step


def rbf_expand_col(x: Column, n: int = RBF_CENTRES, low: float = RBF_LOW, high: float = RBF_HIGH) -> Column:
    """``phi[n i + k] = exp(-((x_i - c_k) / h)^2)``; a missing ``x_i`` gives NULLs."""
    centres, h = rbf_grid(n, low, high)
    grid = F.array(*[F.lit(c) for c in centres])
    return F.flatten(
        F.transform(x, lambda v: F.transform(grid, lambda c: F.exp(-F.pow((v - c) / F.lit(h), 2))))
    )


def moisture_rule(df: DataFrame, layout: Layout = ATMOS) -> DataFrame:
    """``id`` and the cloud-liquid tendencies the published rule fixes, from raw inputs."""
    return df.select(
        layout.id_col,
        *[
            (-valid(F.col(f"{MOISTURE_STATE}_{k}")) / F.lit(MOISTURE_TIMESCALE)).alias(
                f"{MOISTURE_TARGET}_{k}"
            )
            for k in MOISTURE_LEVELS
        ],
    )
