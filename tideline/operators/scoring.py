"""Vectorised scoring of collected models over Arrow batches.

A model version is a few hundred numbers. Inlining it as literal arithmetic
makes expression trees of thousands of nodes per model, which Catalyst and
the code generator handle slowly, so scoring instead ships the parameters
with the task and evaluates every Arrow batch with NumPy matrix operations:
one pass, no shuffle, no per-row Python. Several model versions can be
applied in the same pass, chosen per row by a key column.

Outputs (each optional): `nb` (naive Bayes arg-max), `sgd` and `pac` (linear
arg-max), `mbk` (nearest centre), `dist2` (its squared distance) and `probs`
(the naive Bayes probability of every class). Ties go to the lowest slot. Rows
that are not valid get nulls.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tideline.operators.nearest import finder

OUTPUT_TYPES = {"nb": T.IntegerType(), "sgd": T.IntegerType(), "pac": T.IntegerType(),
                "mbk": T.IntegerType(), "dist2": T.DoubleType(), "probs": T.ArrayType(T.DoubleType())}

# Probabilities below this are reported as 0.
LEAST_PROBABILITY = 1e-12


def _params(models) -> dict:
    """NumPy parameters of a Models bundle."""
    out = {}
    nb = models.nb
    if nb is not None and nb.slots:
        variances = nb.variances()
        keep = [i for i, v in enumerate(variances) if v is not None]
        if keep:
            var = np.array([variances[i] for i in keep], dtype=float)
            const = np.array([math.log(nb.counts[i] / nb.total) for i in keep]) \
                - 0.5 * np.array([sum(math.log(2.0 * math.pi * v) for v in row) for row in var.tolist()])
            out["nb"] = (np.array([nb.slots[i] for i in keep]), const,
                         np.array([nb.means[i] for i in keep], dtype=float), var)
    for name in ("sgd", "pac"):
        lm = getattr(models, name)
        if lm is not None and len(lm.slots):
            bias = np.asarray(lm.bias, dtype=float)
            keep = np.isfinite(bias)
            if keep.any():
                out[name] = (np.array(lm.slots)[keep], np.asarray(lm.weights, dtype=float)[keep], bias[keep])
    if models.mbk is not None and len(models.mbk):
        out["mbk"] = (np.array(models.mbk.slots), np.array(models.mbk.vecs, dtype=float))
    return out


def _runner(params_by_key: dict, outputs: tuple, dims: int, features: str, valid: str | None, key: str | None,
            classes: int, least: float = LEAST_PROBABILITY):
    """The per-partition function; self-contained, so executors need nothing but NumPy and Arrow."""
    nearest = finder()

    def _evaluate(params: dict, x: np.ndarray, outputs) -> dict:
        res = {}
        if ("nb" in outputs or "probs" in outputs) and "nb" in params:
            slots, const, mu, var = params["nb"]
            diff = x[:, None, :] - mu[None, :, :]
            score = const[None, :] - 0.5 * (diff * diff / var[None, :, :]).sum(axis=2)
            res["nb"] = slots[np.argmax(score, axis=1)]
            if "probs" in outputs:
                # Measured from the best score, so that hugely negative scores do not all vanish.
                odds = np.exp(score - score.max(axis=1, keepdims=True))
                share = odds / odds.sum(axis=1, keepdims=True)
                res["probs"] = np.zeros((len(x), classes))
                res["probs"][:, slots] = np.where(share < least, 0.0, share)
        for name in ("sgd", "pac"):
            if name in outputs and name in params:
                slots, w, b = params[name]
                res[name] = slots[np.argmax(x @ w.T + b[None, :], axis=1)]
        if ("mbk" in outputs or "dist2" in outputs) and "mbk" in params:
            slots, c = params["mbk"]
            best, res["dist2"] = nearest(x, c)
            res["mbk"] = slots[best]
        return res

    def run(batches):
        import pyarrow as pa

        for rb in batches:
            n = rb.num_rows
            feats = rb.column(rb.schema.get_field_index(features))
            lengths = feats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = feats.flatten().to_numpy(zero_copy_only=False).astype(float)
            ok = lengths == dims
            if valid is not None:
                ok &= rb.column(rb.schema.get_field_index(valid)).fill_null(False).to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            x = np.zeros((n, dims))
            if ok.any():
                idx = starts[ok][:, None] + np.arange(dims)[None, :]
                x[ok] = flat[idx]
            ok &= np.isfinite(x).all(axis=1)
            if key is None:
                keys = np.zeros(n, dtype=np.int64)
                key_ok = np.ones(n, dtype=bool)
            else:
                kcol = rb.column(rb.schema.get_field_index(key))
                key_ok = ~np.asarray(kcol.is_null().to_numpy(zero_copy_only=False), dtype=bool)
                keys = kcol.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            cols = {o: np.zeros((n, classes) if o == "probs" else n, dtype=np.float64 if o in ("dist2", "probs")
                                else np.int32) for o in outputs}
            have = {o: np.zeros(n, dtype=bool) for o in outputs}
            for k, params in params_by_key.items():
                rows = ok & key_ok & (keys == k)
                if not rows.any():
                    continue
                got = _evaluate(params, x[rows], outputs)
                for o, v in got.items():
                    if o in cols:
                        cols[o][rows] = v
                        have[o][rows] = True
            arrays = list(rb.columns)
            names = list(rb.schema.names)
            for o in outputs:
                if o == "probs":
                    lists = [row if known else None for row, known in zip(cols[o], have[o])]
                    arrays.append(pa.array(lists, type=pa.list_(pa.float64())))
                else:
                    typ = pa.float64() if o == "dist2" else pa.int32()
                    arrays.append(pa.array(cols[o], type=typ, mask=~have[o]))
                names.append(o)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def batch_scorer(models, outputs: tuple[str, ...], dims: int):
    """A function that adds the outputs of one Models bundle to Arrow batches with `features`, for use within a task."""
    return _runner({0: _params(models)}, outputs, dims, "features", None, None, 0)


def score(df: DataFrame, models, outputs=("nb", "sgd", "pac", "mbk"), features: str = "features",
          valid: str | None = "valid", key: str | None = None, dims: int | None = None,
          classes: int = 0) -> DataFrame:
    """`df` with one column per requested output; `probs` needs the number of classes.

    `models` is one Models bundle, or a dict from the integer value of column
    `key` to a bundle, so that each row is scored by its own version.
    """
    bundles = models if isinstance(models, dict) else {0: models}
    if isinstance(models, dict) and key is None:
        raise ValueError("a key column is needed to choose among several models")
    params = {int(k): _params(m) for k, m in bundles.items()}
    if dims is None:
        dims = next((p[name][2].shape[1] if name == "nb" else p[name][1].shape[1]
                     for p in params.values() for name in p), 0)
    outputs = tuple(outputs)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(o, OUTPUT_TYPES[o], True) for o in outputs])
    return df.mapInArrow(_runner(params, outputs, dims, features, valid, key, classes), schema)
