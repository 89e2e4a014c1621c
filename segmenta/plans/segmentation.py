"""The k-means segmentation of rating cards that the reports are built on.

Fit rows are the cards whose 34 outfield skills are all present, repeats included.
Report rows are fit rows with their position recoded to its display label, exact
repeated rows counted once, each carrying its cluster id and squared distance to its
centre.
"""

from __future__ import annotations

from collections import OrderedDict
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.functions.labels import COARSE_ROLES, recode_label, role_group
from segmenta.functions.vectors import complete_features, with_assignment
from segmenta.operators.kmeans import ClusterFit, fit_reproducible, fit_rows
from segmenta.schema import CARD_ID, OUTFIELD_SKILLS
from segmenta.sources.tables import read_table

DEFAULT_K = 4

_FITS: "OrderedDict[tuple, dict[int, ClusterFit]]" = OrderedDict()
_FITS_KEPT = 32


def content_key(df: DataFrame) -> str:
    """A key of the rows of ``df`` in any order: their schema, their number and the sum of their hashes."""
    row_hash = F.xxhash64(*df.columns).cast("decimal(38,0)")
    rows, total = df.agg(F.count(F.lit(1)), F.sum(row_hash)).first()
    return f"{df.schema.simpleString()}:{rows}:{total}"


def reproducible_fits(df: DataFrame, id_col: str, features: Sequence[str], ks: Sequence[int],
                      rounds: int = 20, evaluate: bool = True) -> dict[int, ClusterFit]:
    """:func:`fit_reproducible`, remembered by the content of the input within this driver process.

    The fit is a pure function of the input rows, so a repeated request over the same rows
    reuses the k x d centres instead of refitting, wherever the rows are stored.
    """
    key = (content_key(df), id_col, tuple(features), tuple(sorted(ks)), rounds, evaluate)
    if key not in _FITS:
        _FITS[key] = fit_reproducible(df, id_col, features, ks, rounds, evaluate)
        while len(_FITS) > _FITS_KEPT:
            _FITS.popitem(last=False)
    _FITS.move_to_end(key)
    return _FITS[key]


class CardSegments:
    """Cards segmented by k-means on their outfield skills.

    ``centres`` may be given (for instance from an MLlib fit); otherwise the reproducible
    fit with ``k`` clusters is used, with its silhouette if ``evaluate`` is set.
    """

    def __init__(self, cards: DataFrame, k: int = DEFAULT_K, centres: np.ndarray | None = None,
                 features: Sequence[str] = OUTFIELD_SKILLS, rounds: int = 20, evaluate: bool = False):
        self.cards = cards
        self.features = list(features)
        if centres is None:
            self.fit = reproducible_fits(fit_rows(cards, CARD_ID, self.features), CARD_ID, self.features, [k],
                                         rounds, evaluate)[k]
            centres = self.fit.centres
        else:
            self.fit = None
        self.centres = np.asarray(centres, dtype=np.float64)
        self.k = int(self.centres.shape[0])

    def centre_list(self) -> list[list[float]]:
        return [[float(v) for v in row] for row in self.centres]

    def fit_rows(self) -> DataFrame:
        """All card columns of the fit rows, repeats included."""
        return self.cards.where(complete_features(self.cards, self.features))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``distance_from_center`` (squared) as native columns."""
        return with_assignment(rows, self.features, self.centre_list())

    def assigned(self) -> DataFrame:
        """Fit rows with their cluster id and squared distance, repeats included."""
        return self.assign(self.fit_rows())

    def report_rows(self, with_role: bool = False, taxonomy: dict | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
        """Fit rows with recoded position, exact repeats once, plus cluster id and distance.

        With ``columns`` only those card columns (and ``card_id``) are kept. Rows that share a
        card id are exact copies, so de-duplicating the narrow projection keeps exactly one
        row per distinct card while the shuffle carries a few columns instead of every one.
        Without ``columns`` whole rows are compared.

        With ``with_role`` (or a ``taxonomy``) the role group of the raw code is kept as
        ``role_group``; it is a function of the raw code, so it does not split any row.
        """
        rows = self.assigned()
        if with_role or taxonomy is not None:
            rows = rows.withColumn("role_group", role_group(F.col("position"), taxonomy or COARSE_ROLES))
        rows = rows.withColumn("position", recode_label(F.col("position")))
        if columns is not None:
            keep = [CARD_ID] + [c for c in columns if c != CARD_ID]
            if with_role or taxonomy is not None:
                keep.append("role_group")
            rows = rows.select(*keep, "prediction", "distance_from_center")
        return rows.distinct()


def load_segments(spark: SparkSession, base_dir: str, k: int = DEFAULT_K, evaluate: bool = False) -> CardSegments:
    return CardSegments(read_table(spark, base_dir, "player_cards"), k, evaluate=evaluate)
