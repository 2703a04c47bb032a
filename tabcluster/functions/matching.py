"""One-to-one matching of clusters between two models."""

import numpy as np


def solve_linear_assignment(weights: np.ndarray) -> np.ndarray:
    """Assign each row a distinct column, maximizing total weight. Requires at least as many columns as rows.

    Uses the Hungarian algorithm (Kuhn, 1955): rows are added one at a time along the shortest augmenting path,
    found with Dijkstra's algorithm. Column potentials keep the reduced costs non-negative.
    """
    costs = -weights.astype(np.float64)
    n_cols = weights.shape[1]
    col_to_row = np.full(n_cols, -1)
    potentials = np.zeros(n_cols)
    for row in range(len(costs)):
        distances = costs[row] - potentials
        predecessors = np.full(n_cols, -1)
        unvisited = np.ones(n_cols, bool)
        while col_to_row[col := np.where(unvisited, distances, np.inf).argmin()] >= 0:
            unvisited[col] = False
            reduced_costs = costs[col_to_row[col]] - potentials
            new_distances = distances[col] + reduced_costs - reduced_costs[col]
            is_shorter = unvisited & (new_distances < distances)
            distances[is_shorter], predecessors[is_shorter] = (
                new_distances[is_shorter],
                col,
            )
        potentials[~unvisited] += distances[~unvisited] - distances[col]
        while predecessors[col] >= 0:
            col_to_row[col], col = col_to_row[predecessors[col]], predecessors[col]
        col_to_row[col] = row
    return np.argsort(col_to_row)[n_cols - len(costs) :]
