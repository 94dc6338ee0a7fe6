"""Thresholds and instrument constants, grouped per processing step."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class QCParams:
    area_min: float = 1000.0  # areas below this are flagged and masked


@dataclass(frozen=True)
class BmisParams:
    cut_off: float = 0.4  # minimum relative RSD improvement to accept an internal standard
    cut_off2: float = 0.1  # minimum un-normalised RSD for a change to be worth it
    injection_volume: str = "Inj_vol"  # pseudo internal standard name


@dataclass(frozen=True)
class QuantParams:
    reconstitution_ul: float = 400.0
    filtered_l: float = 5.0
    dilution: float = 2.0
    matched_is_placeholder: float = 100.0  # vial amount the source assigns to IS-matched compounds


@dataclass(frozen=True)
class TraceParams:
    ppm: float = 5.0  # half-width of a trace window in ppm
    min_points: int = 5  # shorter traces are not scored
    c13_shift: float = 1.003355
    skews: tuple = (2.5, 3.0, 4.0, 5.0)  # beta shape skews tried by the quality score
    keep_qscore: float = 20.0


@dataclass(frozen=True)
class FillParams:
    ppm: float = 2.5  # least width of a window
    expand_mz: float = 0.0  # part of its width that a window grows by
    expand_rt: float = 0.0
    margin_mz: float = 0.0  # added on both sides after that
    margin_rt: float = 0.0  # seconds


@dataclass(frozen=True)
class GroupParams:
    mz_gap: float = 0.001
    rt_gap: float = 12.0
    min_fraction: float = 0.1
    min_samples: int = 2


@dataclass(frozen=True)
class AddisoParams:
    remove_match: float = 0.8
    remove_area_cor: float = 0.99
    find_match: float = 0.75
    find_area_cor: float = 0.9


@dataclass(frozen=True)
class KeepParams:
    """How near a feature must be to an ion that clean-up keeps."""

    ppm: float = 5.0
    rt_tolerance: float = 500.0  # seconds


@dataclass(frozen=True)
class AnnotateParams:
    standard_ppm: float = 10.0
    formula_ppm: float = 5.0
    formula_low_mz: float = 200.0


@dataclass(frozen=True)
class FragmentParams:
    precursor_ppm: float = 10.0  # how near a fragment spectrum's ion must be to the peak
    precursor_width: float = 0.5  # m/z below the ion where fragments begin
    width: float = 0.002  # m/z within which fragments of an ion are the same
    min_share: float = 0.1  # fragments must be in more than this share of the ion's spectra
    mass_error: float = 2.0  # usual error of a fragment's mass in ppm
    low_mz: float = 200.0  # lighter fragments have the error of this m/z
    plain_loss: float = 0.5  # worth of a fragment that no common loss leads to
