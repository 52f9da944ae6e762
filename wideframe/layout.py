"""Column layout of a wide sample table.

A sample table holds one row per atmospheric column sample with flat
double columns. Variables come in two roles: ``feature`` (model inputs)
and ``target`` (model outputs). A *profile* is one physical quantity
sampled on every vertical level, stored as ``<name>_0`` .. ``<name>_{L-1}``
(level 0 at the top of the atmosphere). Order matters: packed vectors,
reshapes and model weights all index variables by position.

The layout is a parameter of every operator; :data:`ATMOS` is the
556-feature / 368-target preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Feature blocks of the atmospheric preset, in column order: six state
# profiles, sixteen surface/forcing scalars, then three gas profiles.
FEATURE_STATE_PROFILES = (
    "state_t", "state_q0001", "state_q0002", "state_q0003", "state_u", "state_v",
)
FEATURE_SCALARS = (
    "state_ps", "pbuf_SOLIN", "pbuf_LHFLX", "pbuf_SHFLX", "pbuf_TAUX", "pbuf_TAUY",
    "pbuf_COSZRS", "cam_in_ALDIF", "cam_in_ALDIR", "cam_in_ASDIF", "cam_in_ASDIR",
    "cam_in_LWUP", "cam_in_ICEFRAC", "cam_in_LANDFRAC", "cam_in_OCNFRAC",
    "cam_in_SNOWHLAND",
)
FEATURE_GAS_PROFILES = ("pbuf_ozone", "pbuf_CH4", "pbuf_N2O")

# Target blocks: six tendency profiles, then eight surface scalars.
TARGET_PROFILES = (
    "ptend_t", "ptend_q0001", "ptend_q0002", "ptend_q0003", "ptend_u", "ptend_v",
)
TARGET_SCALARS = (
    "cam_out_NETSW", "cam_out_FLWDS", "cam_out_PRECSC", "cam_out_PRECC",
    "cam_out_SOLS", "cam_out_SOLL", "cam_out_SOLSD", "cam_out_SOLLD",
)

ROLES = ("feature", "target")


@dataclass(frozen=True)
class Block:
    """A run of columns: a profile (``levels`` columns) or a scalar."""

    name: str
    is_profile: bool


@dataclass(frozen=True)
class Layout:
    """Ordered feature and target blocks with a shared level count."""

    feature_blocks: tuple[Block, ...]
    target_blocks: tuple[Block, ...]
    levels: int
    id_col: str = "sample_id"
    block_col: str = "block_id"
    _cache: dict = field(default_factory=dict, compare=False, hash=False, repr=False)

    def _expand(self, blocks: tuple[Block, ...]) -> list[str]:
        out: list[str] = []
        for b in blocks:
            if b.is_profile:
                out.extend(f"{b.name}_{lvl}" for lvl in range(self.levels))
            else:
                out.append(b.name)
        return out

    @property
    def features(self) -> list[str]:
        if "f" not in self._cache:
            self._cache["f"] = self._expand(self.feature_blocks)
        return list(self._cache["f"])

    @property
    def targets(self) -> list[str]:
        if "t" not in self._cache:
            self._cache["t"] = self._expand(self.target_blocks)
        return list(self._cache["t"])

    def names(self, role: str) -> list[str]:
        if role == "feature":
            return self.features
        if role == "target":
            return self.targets
        raise ValueError(f"unknown role {role!r}")

    @property
    def n_features(self) -> int:
        return len(self.features)

    @property
    def n_targets(self) -> int:
        return len(self.targets)

    def variables(self) -> list[tuple[str, int, str]]:
        """All variables as ``(role, pos, name)`` in documented order."""
        return [(r, i, n) for r in ROLES for i, n in enumerate(self.names(r))]

    def offset(self, role: str, block: str) -> int:
        """Position of the first column of ``block`` within its role."""
        pos = 0
        blocks = self.feature_blocks if role == "feature" else self.target_blocks
        for b in blocks:
            if b.name == block:
                return pos
            pos += self.levels if b.is_profile else 1
        raise KeyError(block)

    def profiles(self, role: str) -> list[str]:
        blocks = self.feature_blocks if role == "feature" else self.target_blocks
        return [b.name for b in blocks if b.is_profile]

    def scalars(self, role: str) -> list[str]:
        blocks = self.feature_blocks if role == "feature" else self.target_blocks
        return [b.name for b in blocks if not b.is_profile]


def make_layout(
    feature_profiles_head: tuple[str, ...],
    feature_scalars: tuple[str, ...],
    feature_profiles_tail: tuple[str, ...],
    target_profiles: tuple[str, ...],
    target_scalars: tuple[str, ...],
    levels: int,
) -> Layout:
    fb = (
        tuple(Block(n, True) for n in feature_profiles_head)
        + tuple(Block(n, False) for n in feature_scalars)
        + tuple(Block(n, True) for n in feature_profiles_tail)
    )
    tb = tuple(Block(n, True) for n in target_profiles) + tuple(
        Block(n, False) for n in target_scalars
    )
    return Layout(fb, tb, levels)


ATMOS = make_layout(
    FEATURE_STATE_PROFILES,
    FEATURE_SCALARS,
    FEATURE_GAS_PROFILES,
    TARGET_PROFILES,
    TARGET_SCALARS,
    levels=60,
)
