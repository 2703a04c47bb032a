"""Brute-force reference implementations, written independently of the library to verify its results."""

import re
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from tabcluster.food import CATEGORY_COLUMNS, DATA_COLUMNS, PANEL_WIDTH, PRODUCT_COLUMNS

_WHITESPACE = " \t\n\r\f\v"


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(_WHITESPACE)
    ):
        return None
    with np.errstate(over="ignore"):
        value = float(np.float32(text))
    return value if np.isfinite(value) else None


def is_missing(text: str | None) -> bool:
    return text is None or text.strip(_WHITESPACE).lower() == "nan"


def parse_exports(folder: str) -> list[dict]:
    rows = []
    for line in table(folder, "export_lines"):
        if line["line_no"] > 1 and line["line_text"].strip(_WHITESPACE):
            fields = re.findall(r'\t(?:"([^"]*)"?|([^\t]*))', "\t" + line["line_text"])
            values = [quoted or unquoted or None for quoted, unquoted in fields]
            rows.append(
                dict.fromkeys(PRODUCT_COLUMNS) | dict(zip(PRODUCT_COLUMNS, values))
            )
    return rows


class PreparedDataset:
    """The valid rows of a raw table and their scaled feature matrix."""

    def __init__(self, raw: list[dict], extra_categories: tuple[str, ...] = ()):
        candidates = (*extra_categories, *DATA_COLUMNS)
        categories = (*CATEGORY_COLUMNS, *extra_categories)
        self.columns = [
            name
            for name in candidates
            if 2 * sum(is_missing(row[name]) for row in raw) <= len(raw)
        ]
        self.numeric = [name for name in self.columns if name not in categories]
        self.rows = [row for row in raw if self.status(row) == "scored"]
        self.categorical = [name for name in categories if name in self.columns]
        self.flags = [
            (name, value)
            for name in self.categorical
            for value in sorted({row[name] for row in self.rows})
        ]
        self.names = self.numeric + [f"{name}_{value}" for name, value in self.flags]
        features = self._features(self.rows)
        self.deviations = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0, ddof=1), np.inf
        )
        self.scaled = features / self.deviations

    def status(self, row: dict) -> str:
        if any(row[name] is None for name in self.columns):
            return "incomplete"
        return (
            "invalid"
            if any(parse_number(row[name]) is None for name in self.numeric)
            else "scored"
        )

    def _features(self, rows: list[dict]) -> np.ndarray:
        return np.array(
            [
                [
                    *(parse_number(row[name]) for name in self.numeric),
                    *(row[name] == value for name, value in self.flags),
                ]
                for row in rows
            ]
        )

    def scale(self, rows: list[dict]) -> np.ndarray:
        return self._features(rows) / self.deviations


@cache
def load_prepared_products(folder: str) -> PreparedDataset:
    return PreparedDataset(table(folder, "food_products"))


@cache
def load_panels(
    folder: str, name: str = "nutrient_panels"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and readings of the valid panels, sorted by id."""
    valid_panels = sorted(
        (row["panel_id"], row["readings"])
        for row in table(folder, name)
        if len(row["readings"] or []) == PANEL_WIDTH
        and np.isfinite(np.array(row["readings"], dtype=float)).all()
    )
    return tuple(map(np.array, zip(*valid_panels)))


def load_centre_set(folder: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    members = (row for row in table(folder, "start_centres") if row["set_name"] == name)
    rows = sorted((row["centre_id"], row["centre"]) for row in members)
    return tuple(map(np.array, zip(*rows)))


def sq_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([((vectors - other) ** 2).sum(axis=1) for other in others]).T


def moved(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the updated centres after one k-means iteration."""
    labels = sq_distances(vectors, centres).argmin(axis=1)
    return np.array(
        [
            vectors[labels == i].mean(axis=0) if i in labels else centre
            for i, centre in enumerate(centres)
        ]
    )


def cost(vectors: np.ndarray, centres: np.ndarray) -> float:
    return sq_distances(vectors, centres).min(axis=1).sum()


def nearest_centroid_agreement(vectors: np.ndarray, labels: np.ndarray) -> float:
    """Return the fraction of vectors assigned to their nearest centroid. Identical vectors must share a label."""
    assert len(np.unique(np.column_stack([vectors, labels]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    distances = sq_distances(
        vectors, [vectors[labels == label].mean(axis=0) for label in unique_labels]
    )
    return np.mean(
        distances[np.arange(len(assignments)), assignments] <= distances.min(axis=1)
    )


def silhouettes(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each vector's silhouette score from all pairwise squared distances."""
    _, assignments = np.unique(labels, return_inverse=True)
    sizes = np.bincount(assignments)
    sq_norms = (vectors**2).sum(axis=1)
    scores = []
    for vector, sq_norm, label in zip(vectors, sq_norms, assignments):
        totals = np.bincount(assignments, sq_norms + sq_norm - 2 * vectors @ vector)
        a = totals[label] / max(sizes[label] - 1, 1)
        b = np.delete(totals / sizes, label).min()
        scores.append(0 if sizes[label] == 1 or a == b else (b - a) / max(a, b))
    return np.array(scores)


def principal_axes(
    vectors: np.ndarray, num_components: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Compute sign-normalized principal axes and their explained variance ratios using SVD."""
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    signed_axes = [
        axis * np.sign(axis[np.abs(axis) > 1e-9][0]) for axis in axes[:num_components]
    ]
    return (
        np.array(signed_axes),
        (singular_values**2 / (singular_values**2).sum())[:num_components],
    )


def neighbors(
    ids: np.ndarray, vectors: np.ndarray, k: int = 30
) -> dict[int, list[tuple[float, int]]]:
    """Return each id's k nearest neighbors as ``(distance, id)``, using exhaustive search."""
    neighbors_by_id = {}
    for query_id, vector in zip(ids.tolist(), vectors):
        distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        order = np.lexsort((ids, distances))
        order = order[ids[order] != query_id][:k]
        neighbors_by_id[query_id] = list(
            zip(distances[order].tolist(), ids[order].tolist())
        )
    return neighbors_by_id


@cache
def panel_neighbors(folder: str) -> dict[int, list[tuple[float, int]]]:
    return neighbors(*load_panels(folder))


def link_weights(distances: np.ndarray, target: float) -> np.ndarray:
    """Compute one node's edge weights by bisection on log(sigma)."""
    shifted_distances = np.maximum(
        distances - min(distances[distances > 0], default=0), 0
    )
    low, high = -300.0, 300.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if np.exp(-shifted_distances / np.exp(mid)).sum() < target
            else (low, mid)
        )
    return np.exp(-shifted_distances / np.exp(low))


@cache
def panel_affinities(folder: str) -> dict[tuple[int, int], float]:
    affinities = defaultdict(float)
    for src, edges in panel_neighbors(folder).items():
        for (_, dst), weight in zip(
            edges, link_weights(np.array([edge[0] for edge in edges]), np.log2(30))
        ):
            pair = min(src, dst), max(src, dst)
            affinities[pair] += weight - affinities[pair] * weight
    return dict(affinities)


def lowest_reachable(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency, component_ids = defaultdict(list), {}
    for left, right in edges:
        adjacency[left].append(right)
        adjacency[right].append(left)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids
