"""Exact Shapley values, computed by weighted least squares in rational arithmetic.

The values are the best additive fit to a game's coalition payoffs under the Shapley kernel, subject
to summing to the payoff of the grand coalition. See A. Charnes et al., "Extremal Principle
Solutions of Games in Characteristic Function Form", 1988. A coalition is a bitmask of players.
"""

from fractions import Fraction
from math import comb

Matrix = list[list[Fraction]]


def shapley_coefficients(n_players: int) -> Matrix:
    """Return the player-by-coalition matrix that maps coalition payoffs to Shapley values.

    The normal equations have the same left-hand side in every game, and a right-hand side that is
    linear in the payoffs. Solving them once with a column per coalition therefore solves all games.
    The empty coalition has zero payoff.
    """
    players = range(n_players)
    grand_coalition = 2**n_players - 1
    coalitions = range(grand_coalition + 1)
    kernel = [
        _kernel_weight(n_players, coalition.bit_count()) for coalition in coalitions
    ]

    equations = []
    for player in players:
        rhs = [
            kernel[coalition] * (coalition >> player & 1) for coalition in coalitions
        ]
        lhs = [sum(rhs[c] for c in coalitions if c >> other & 1) for other in players]
        # The last unknown is the Lagrange multiplier of the efficiency constraint (the last row).
        equations.append([*lhs, Fraction(1), *rhs])
    efficiency = [
        *[1] * n_players,
        0,
        *(coalition == grand_coalition for coalition in coalitions),
    ]
    return _solve_linear_system([*equations, list(map(Fraction, efficiency))])[
        :n_players
    ]


def _kernel_weight(n_players: int, size: int) -> Fraction:
    """Return the Shapley kernel weight for a coalition of ``size`` players.

    The empty and grand coalitions are matched exactly, so they get zero weight in the fit.
    """
    if size in (0, n_players):
        return Fraction(0)
    return Fraction(n_players - 1, comb(n_players, size) * size * (n_players - size))


def _solve_linear_system(rows: Matrix) -> Matrix:
    """Solve ``AX = B`` by Gauss-Jordan elimination on ``[A | B]``; ``A`` must be nonsingular."""
    for column in range(len(rows)):
        pivot = rows.pop(next(i for i in range(column, len(rows)) if rows[i][column]))
        pivot = [entry / pivot[column] for entry in pivot]
        rows = [
            [a - row[column] * b for a, b in zip(row, pivot, strict=True)]
            for row in rows
        ]
        rows.insert(column, pivot)
    return [row[len(rows) :] for row in rows]
