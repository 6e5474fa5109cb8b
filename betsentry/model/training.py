"""Gradient-boosted trees with logistic loss that stop when validation rows gain no more.

Fitting sorts every feature into bins once; each level of a tree then needs
only the sums of gradients per node, feature and bin. Customers are dealt by
hash into blocks of about ``BLOCK_ROWS``, and each block is fitted in a task of
its own, for many settings at a time. A model holds the trees of all blocks and
averages them, so it learns from every customer, no task grows with the data,
and no row passes through the driver. Beyond ``MOST_BLOCKS`` blocks, the model
learns from the customers of that many: this bounds the size of a model.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATIENCE = 50
BINS = 64
BLOCK_ROWS = 250_000
MOST_BLOCKS = 16

#: Multiples of 1 / EXACT below 1 have exact sums over up to 2**21 rows.
EXACT = 2.0**32

#: Rows per node from which two features are summed up at once.
PAIRED_ROWS = 15_000

#: A leaf changes the log-odds by at most this much, before the learning rate.
MOST_STEP = 4.0

FIT_SCHEMA = """
    trial int, block int, rounds int, base double, split_features binary, split_values binary, leaves binary, losses array<double>,
    validation array<struct<score: double, positives: bigint, rows: bigint>>
"""


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings as a tuner draws them.

    ``gamma`` is the least loss reduction of a split; ``min_child_weight`` the
    fewest rows of a leaf. ``reg_alpha`` and ``reg_lambda`` are recorded only:
    the drawn values truncate to 0.
    """

    max_depth: int = 5
    learning_rate: float = 0.1
    n_estimators: int = 50
    gamma: int = 0
    min_child_weight: int = 1
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0

    def as_dict(self) -> dict:
        return asdict(self)

    def with_rounds(self, n: int) -> "BoostParams":
        return replace(self, n_estimators=n)


@dataclass
class Trees:
    """Complete trees of equal depth. A row goes right where its feature is at least the split value."""

    base: float
    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of ``x``."""
        out = np.full(len(x), self.base)
        cells, starts = x.ravel(), np.arange(len(x)) * x.shape[1]
        for features, values, leaves in zip(self.split_features, self.split_values, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (cells.take(starts + features.take(node)) >= values.take(node))
            out += leaves.take(node - len(features))
        return out


def grow_tree(binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, params: BoostParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splits level by level where the loss falls most; returns each node's feature and first bin to the right, and each row's leaf.

    Only the smaller part of a split node is summed up; the other part is the rest of the node. Gradients
    are first rounded to fractions whose sums are exact, so this gives the same sums as adding up its rows.
    """
    rows, features = binned.shape
    gradient, curvature = (np.round(w * EXACT) / EXACT for w in (gradient, curvature))
    split_feature = np.zeros(2**params.max_depth - 1, np.int64)
    split_bin = np.full(len(split_feature), BINS)
    leaf, going = np.zeros(rows, np.int64), np.arange(rows)
    bins, whole = np.ascontiguousarray(binned.T), None
    # Where nodes are large, two features are summed up at once: the sums per pair of bins hold those of both.
    seconds = np.minimum(np.arange(1, features + 1, 2), features - 1)
    pairs = bins[::2].astype(np.uint16) * BINS + bins[seconds]
    # Of the level's nodes that have rows: their places in the whole level, and which are summed up row by row.
    names, summed = np.zeros(1, np.int64), np.ones(1, bool)
    node = np.zeros(rows, np.int64)
    for level in range(params.max_depth):
        if not len(going):
            break
        sums = np.empty((3, len(names), features, BINS))
        parts = summed.sum()
        paired = len(going) > parts * PAIRED_ROWS
        rows_of = np.flatnonzero(summed.take(node))
        first = ((np.cumsum(summed) - 1) * (BINS**2 if paired else BINS)).take(node.take(rows_of))
        rows_of = going.take(rows_of)
        weights = gradient.take(rows_of), curvature.take(rows_of), None
        for place, column in enumerate(pairs if paired else bins):
            cell = first + column.take(rows_of)
            for total, weight in zip(sums, weights):
                if paired:
                    both = np.bincount(cell, weight, parts * BINS**2).reshape(-1, BINS, BINS)
                    total[summed, 2 * place], total[summed, seconds[place]] = both.sum(axis=2), both.sum(axis=1)
                else:
                    total[summed, place] = np.bincount(cell, weight, parts * BINS).reshape(-1, BINS)
        if whole is not None:
            sums[:, ~summed] = whole - sums[:, summed]
        left = np.cumsum(sums, axis=3)
        right = left[..., -1:] - left
        worth = lambda parts: parts[0] ** 2 / np.maximum(parts[1], 1e-12)
        gain = (worth(left) + worth(right) - worth(left[..., -1:])) / 2 - params.gamma
        gain[np.minimum(left[2], right[2]) < max(1, params.min_child_weight)] = -np.inf
        best = gain.reshape(len(names), -1).argmax(axis=1)
        splits = gain.reshape(len(names), -1)[np.arange(len(names)), best] > 1e-9
        if not splits.all():
            stays = splits.take(node)
            ended, kept = np.flatnonzero(~stays), np.flatnonzero(stays)
            leaf[going.take(ended)] = (names << params.max_depth - level).take(node.take(ended))
            going = going.take(kept)
            node = (np.cumsum(splits) - 1).take(node.take(kept))
        names, whole = names[splits], sums[:, splits]
        feature, last_left = np.divmod(best[splits], BINS)
        split_feature[2**level - 1 + names] = feature
        split_bin[2**level - 1 + names] = last_left + 1
        smaller = (left[2] <= right[2])[splits, feature, last_left]
        summed = np.column_stack([smaller, ~smaller]).ravel()
        names = np.add.outer(2 * names, [0, 1]).ravel()
        own = bins.ravel().take((feature * rows).take(node) + going)
        node = 2 * node + (own > last_left.astype(np.uint8).take(node))
    leaf[going] = names.take(node)
    return split_feature, split_bin, leaf


def boost(x: np.ndarray, y: np.ndarray, check_x: np.ndarray, check_y: np.ndarray, params: BoostParams, patience: int = PATIENCE) -> tuple[Trees, list[float]]:
    """Fits trees to the rows (x, y) until the loss on the check rows has not fallen for ``patience`` rounds.

    Returns the trees up to the best round, and the loss after every round.
    Without check rows, the rows themselves are checked.
    """
    if not len(check_y):
        check_x, check_y = x, y
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="inverted_cdf")) for column in x.T]
    # One feature's bins lie side by side: they are read together.
    binned = np.array([np.searchsorted(e, column, "right") for e, column in zip(edges, x.T)], np.uint8).T
    limits = np.array([np.append(e, np.full(BINS - len(e), np.inf)) for e in edges])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = math.log(share / (1 - share))
    margin, check = np.full(len(y), base), np.full(len(check_y), base)
    trees, losses, best = [], [], 0
    for turn in range(params.n_estimators):
        p = 1 / (1 + np.exp(-margin))
        features, bins, leaf = grow_tree(binned, y - p, p * (1 - p), params)
        up, weight = (np.bincount(leaf, w, len(features) + 1) for w in (y - p, p * (1 - p)))
        steps = params.learning_rate * np.clip(up / np.maximum(weight, 1e-12), -MOST_STEP, MOST_STEP)
        trees.append((features, limits[features, bins - 1], steps))
        margin += steps[leaf]
        check += Trees(0.0, *(part[None] for part in trees[-1])).margins(check_x)
        losses.append(float(np.logaddexp(0, np.where(check_y == 1, -check, check)).mean()))
        if losses[turn] < losses[best]:
            best = turn
        elif turn - best >= patience:
            break
    return Trees(base, *(np.array(part) for part in zip(*trees[: best + 1]))), losses


@dataclass
class FittedBooster:
    """A fitted model, the rounds it keeps, and what it was fit with."""

    trees: Trees
    rounds: int
    params: BoostParams
    losses: list[float] = field(default_factory=list)

    def score(self, df: DataFrame, feature_names, out: str = "score") -> DataFrame:
        """Adds the probability of label 1; a row with any NULL feature gets a NULL score."""
        trees = self.trees

        @F.pandas_udf("double")
        def probability(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-trees.margins(rows.to_numpy(np.float64)))))

        names = list(feature_names)
        complete = F.lit(True)
        for name in names:
            complete = complete & F.col(name).isNotNull()
        inputs = F.struct(*[F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name) for name in names])
        return df.withColumn(out, F.when(complete, probability(inputs)))


def shared_out(trials: dict[int, BoostParams], lanes: int) -> dict[int, int]:
    """The lane of each trial: the longest go first, each to the lane with the least work so far."""
    lane_of, work = {}, [0] * lanes
    for trial, params in sorted(trials.items(), key=lambda item: -item[1].n_estimators * (item[1].max_depth + 1)):
        lane_of[trial] = lane = work.index(min(work))
        work[lane] += params.n_estimators * (params.max_depth + 1)
    return lane_of


def fit_trials(
    train: DataFrame, validation: DataFrame, feature_names, trials: dict[int, BoostParams], lanes: int = 1, label_col: str = "label", patience: int = PATIENCE
) -> DataFrame:
    """Fits every trial's settings on every block; one row of ``FIT_SCHEMA`` per trial and block.

    ``train`` and ``validation`` hold the feature columns and the label. In
    each block, at most ``lanes`` trials are fitted at once. ``validation``
    counts the block's validation rows by the score that its own trees give.
    """
    names = list(feature_names)
    side = lambda rows, checks: rows.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names], F.col(label_col).cast("int").alias("label"), F.lit(checks).alias("checks"))
    rows = side(train, False).unionAll(side(validation, True))
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    dealt = (
        rows.withColumn("block", F.pmod(F.xxhash64(*names, "label"), F.lit(blocks)).cast("int"))
        .where(F.col("block") < MOST_BLOCKS)
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    )

    lane_of = shared_out(trials, lanes)

    def fit(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        # Sums of fractions depend on their order; with the rows sorted, reruns agree to the last digit.
        block = block.sort_values([*names, "label"])
        parts = [block[block["checks"] == checks] for checks in (False, True)]
        (x, y), (check_x, check_y) = [(part[names].to_numpy(np.float64), part["label"].to_numpy(np.float64)) for part in parts]
        out = []
        for trial, params in trials.items():
            if lane_of[trial] != key[1] or not len(y):
                continue
            trees, losses = boost(x, y, check_x, check_y, params, patience)
            scores, at = np.unique(1 / (1 + np.exp(-trees.margins(check_x))), return_inverse=True)
            counted = zip(scores.tolist(), np.bincount(at, check_y, len(scores)).astype(int).tolist(), np.bincount(at, minlength=len(scores)).tolist())
            packed = [part.astype(kind).tobytes() for part, kind in ((trees.split_features, "<i4"), (trees.split_values, "<f8"), (trees.leaves, "<f8"))]
            out.append((trial, int(key[0]), len(trees.leaves), trees.base, *packed, losses, [dict(zip(("score", "positives", "rows"), c)) for c in counted]))
        columns = ["trial", "block", "rounds", "base", "split_features", "split_values", "leaves", "losses", "validation"]
        return pd.DataFrame(out, columns=columns)

    return dealt.groupBy("block", "lane").applyInPandas(fit, FIT_SCHEMA)


def combined(fits: list, params: BoostParams) -> FittedBooster:
    """One model from the fits of a single trial's blocks: its log-odds are the mean of theirs.

    Without any training row, everyone gets the same score.
    """
    inner = 2**params.max_depth - 1
    unpack = lambda name, kind, width: np.concatenate([np.frombuffer(fit[name], kind).reshape(-1, width) for fit in fits] or [np.zeros((0, width), kind)])
    trees = Trees(
        float(np.mean([fit["base"] for fit in fits])) if fits else 0.0,
        unpack("split_features", "<i4", inner),
        unpack("split_values", "<f8", inner),
        unpack("leaves", "<f8", inner + 1) / max(1, len(fits)),
    )
    losses = [float(np.mean(turn)) for turn in zip(*(fit["losses"] for fit in fits))]
    return FittedBooster(trees, max((fit["rounds"] for fit in fits), default=0), params, losses)


def fit_with_early_stopping(
    train: DataFrame, validation: DataFrame, feature_names, params: BoostParams, label_col: str = "label", patience: int = PATIENCE
) -> FittedBooster:
    """Fits a single model on ``train``; the trees up to the best validation round stay."""
    fits = fit_trials(train, validation, feature_names, {1: params}, label_col=label_col, patience=patience)
    return combined(fits.drop("validation").orderBy("block").collect(), params)
