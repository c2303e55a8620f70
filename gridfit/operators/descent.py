"""Step rules, gradient descent and line searches on sufficient statistics.

For squared loss everything a descent step needs is a function of the Gram statistics
``G = sum w x x'``, ``b = sum w x y``, ``c = sum w y^2`` and ``n``:

    L(theta) = c - 2 theta.b + theta' G theta          (sum reduction; divide by n for mean)
    g(theta) = -2 (b - G theta)
    L(theta - a g) = L(theta) - a g.g + a^2 g' G g     (a parabola along the gradient)

Spark computes the statistics in one pass over the table (``regression.gram_stats``); the
functions here then run the sequential part of each method on those small arrays, inside
``mapInPandas`` tasks, one statistics row per group. The methods are the textbook ones:
only the evaluation of L and g is done from the statistics instead of rescanning the rows
once per step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

GOLDEN = (math.sqrt(5.0) - 1.0) / 2.0


@dataclass(frozen=True)
class Stats:
    """Gram statistics of one group: G (d x d), b (d), c, n."""
    G: np.ndarray
    b: np.ndarray
    c: float
    n: float

    @classmethod
    def from_row(cls, xtx, xty, yty, n) -> "Stats":
        b = np.asarray(xty, dtype=float)
        d = b.shape[0]
        return cls(np.asarray(xtx, dtype=float).reshape(d, d), b, float(yty), float(n))

    def scale(self, reduction: str) -> float:
        return 1.0 / self.n if reduction == "mean" and self.n > 0 else 1.0

    def loss(self, theta: np.ndarray, reduction: str = "sum") -> float:
        with np.errstate(all="ignore"):
            v = self.c - 2.0 * theta @ self.b + theta @ self.G @ theta
        return float(v * self.scale(reduction))

    def grad(self, theta: np.ndarray, reduction: str = "sum") -> np.ndarray:
        with np.errstate(all="ignore"):
            return -2.0 * (self.b - self.G @ theta) * self.scale(reduction)


def step_size(rule: str, alpha0: float, decay: float | None, gamma: float | None,
              every: int | None, t: int) -> float:
    """Step size at update ``t`` (from 0) of a schedule."""
    if rule == "constant":
        return alpha0
    if rule == "exponential":
        return alpha0 * math.exp(-(decay or 0.0) * t)
    if rule == "inverse":
        return alpha0 / (1.0 + (decay or 0.0) * t)
    if rule == "step":
        return alpha0 * (gamma if gamma is not None else 1.0) ** (t // max(int(every or 1), 1))
    raise ValueError(f"unknown step rule {rule!r}")


def solve(st: Stats, rcond: float = 1e-12) -> tuple[np.ndarray | None, str]:
    """Least-squares parameters from the normal equations, or (None, 'singular').

    The system is scaled to unit diagonal before the rank test, so features on very
    different scales (such as x and x^2) are judged fairly.
    """
    G, b = st.G, st.b
    diag = np.diag(G)
    if not np.all(np.isfinite(G)) or np.any(diag <= 0):
        return None, "singular"
    s = np.sqrt(diag)
    C = G / np.outer(s, s)
    eig = np.linalg.eigvalsh(C)
    if eig.min() <= rcond * max(eig.max(), 1.0) * C.shape[0]:
        return None, "singular"
    theta = np.linalg.solve(C, b / s) / s
    return theta, "ok"


def largest_eigenvalue(st: Stats) -> float:
    return float(np.linalg.eigvalsh(st.G).max())


@dataclass
class Trace:
    """Per-update history of a descent run."""
    iteration: list
    alpha: list
    loss: list
    grad_norm: list
    theta: list

    @classmethod
    def empty(cls) -> "Trace":
        return cls([], [], [], [], [])

    def add(self, t, a, loss, gn, theta):
        self.iteration.append(t)
        self.alpha.append(a)
        self.loss.append(loss)
        self.grad_norm.append(gn)
        self.theta.append(np.asarray(theta, dtype=float).tolist())


def _bad(loss: float, limit: float) -> bool:
    return not math.isfinite(loss) or loss > limit


def descend(st: Stats, theta0, alpha_at, reduction: str, max_updates: int,
            grad_tol: float | None = None, diverge_factor: float = 1e12):
    """Gradient descent ``theta <- theta - alpha_t g(theta)``.

    Stops before an update when ``|g| <= grad_tol`` ('converged'), after an update whose
    loss is non-finite or above ``diverge_factor * L(theta0)`` ('diverged'), or after
    ``max_updates`` updates ('max_iter'). Returns (theta, loss, updates, status, trace);
    the trace logs each update's step, loss after it, gradient length and new theta.
    """
    theta = np.asarray(theta0, dtype=float).copy()
    limit = diverge_factor * st.loss(theta, reduction)
    trace = Trace.empty()
    status = "max_iter"
    t = 0
    while t < max_updates:
        g = st.grad(theta, reduction)
        gn = float(np.linalg.norm(g))
        if grad_tol is not None and gn <= grad_tol:
            status = "converged"
            break
        a = alpha_at(t)
        with np.errstate(all="ignore"):
            theta = theta - a * g
        loss = st.loss(theta, reduction)
        trace.add(t, a, loss, gn, theta)
        t += 1
        if _bad(loss, limit):
            status = "diverged"
            break
    return theta, st.loss(theta, reduction), t, status, trace


def schedule_history(st: Stats, rule: dict, n_rows: int = 100,
                     diverge_factor: float = 1e12) -> Trace:
    """Rows t = 0..n_rows-1 of one schedule from theta = 0: alpha_t, L(theta_t), |g(theta_t)|,
    theta_t. Stops after the first row whose loss is non-finite or above the limit."""
    red = rule["reduction"]
    theta = np.zeros(st.b.shape[0])
    limit = diverge_factor * st.loss(theta, red)
    trace = Trace.empty()
    for t in range(n_rows):
        a = step_size(rule["rule"], rule["alpha0"], rule.get("decay"), rule.get("gamma"),
                      rule.get("every"), t)
        loss = st.loss(theta, red)
        g = st.grad(theta, red)
        trace.add(t, a, loss, float(np.linalg.norm(g)), theta)
        if _bad(loss, limit):
            break
        with np.errstate(all="ignore"):
            theta = theta - a * g
    return trace


class Line:
    """The loss along ``theta - a g``: ``L(a) = L0 + f(a)``, ``f(a) = -a g.g + a^2 g'Gg``.

    Comparisons use ``f`` alone, so they are not lost in the rounding of a large ``L0``.
    ``evals`` counts loss evaluations.
    """

    def __init__(self, st: Stats, theta):
        self.theta = np.asarray(theta, dtype=float)
        self.L0 = st.loss(self.theta)
        self.g = st.grad(self.theta)
        self.gg = float(self.g @ self.g)
        self.q = float(self.g @ st.G @ self.g)
        self.evals = 0

    def f(self, a: float) -> float:
        self.evals += 1
        with np.errstate(all="ignore"):
            return -a * self.gg + a * a * self.q

    def loss(self, a: float) -> float:
        with np.errstate(all="ignore"):
            return self.L0 - a * self.gg + a * a * self.q

    def rise(self, a: float, b: float) -> float:
        """``L(b) - L(a)`` in the factored form ``(b - a)(q (a + b) - g.g)``, which keeps
        its sign right even when the two losses agree to many digits."""
        self.evals += 1
        with np.errstate(all="ignore"):
            return (b - a) * (self.q * (a + b) - self.gg)


def exact_alpha(line: Line) -> float:
    """Minimizer of the parabola: ``g.g / (2 g'Gg)``; 0 when the gradient vanishes."""
    if line.gg == 0 or line.q <= 0:
        return 0.0
    return line.gg / (2.0 * line.q)


def bracket(line: Line, alpha_start: float = 1e-12, max_doublings: int = 2000):
    """Double alpha from ``alpha_start`` until the loss rises: (alpha_max, evaluations)."""
    prev = 0.0  # L(theta) itself, known without a pass
    a = alpha_start
    for k in range(max_doublings):
        if line.rise(prev, a) > 0:
            return a, k + 1
        if not math.isfinite(a):
            break
        prev = a
        a *= 2.0
    return None, max_doublings


def bisection(line: Line, hi: float, rel_tol: float = 1e-7):
    """Keep the downhill half of [0, hi] until it is at most ``rel_tol * hi`` wide."""
    lo, width_goal = 0.0, rel_tol * hi
    start = line.evals
    while hi - lo > width_goal:
        mid = 0.5 * (lo + hi)
        eps = (hi - lo) * 1e-6
        if line.rise(mid, mid + eps) < 0:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi), line.evals - start


def golden_section(line: Line, hi: float, rel_tol: float = 1e-7):
    """Golden-section search on [0, hi], reusing the surviving probe every round."""
    a, b = 0.0, hi
    goal = rel_tol * hi
    start = line.evals
    c1, c2 = b - GOLDEN * (b - a), a + GOLDEN * (b - a)
    line.evals += 2
    while b - a > goal:
        # One new probe per round; the comparison reuses the surviving one.
        if line.rise(c2, c1) < 0:
            b, c2 = c2, c1
            c1 = b - GOLDEN * (b - a)
        else:
            a, c1 = c1, c2
            c2 = a + GOLDEN * (b - a)
    return 0.5 * (a + b), line.evals - start


def steepest_descent_exact(st: Stats, theta0, max_updates: int = 50, rel_tol: float = 1e-9):
    """Steepest descent with the exact step along the gradient (sum loss).

    Stops when ``|g| <= rel_tol * |g(theta0)|`` or after ``max_updates``.
    """
    theta = np.asarray(theta0, dtype=float).copy()
    g0 = float(np.linalg.norm(st.grad(theta)))
    t = 0
    while t < max_updates:
        line = Line(st, theta)
        if math.sqrt(line.gg) <= rel_tol * g0 or line.gg == 0:
            break
        theta = theta - exact_alpha(line) * line.g
        t += 1
    return theta, st.loss(theta), t
