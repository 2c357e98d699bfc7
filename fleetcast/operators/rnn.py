"""Arithmetic of the recurrent next-step forecaster, on NumPy arrays.

The network reads one value per step into H ReLU units and emits a linear output:

    s_0 = 0
    s_t = max(0, x_t * w_in + s_(t-1) @ w_rec + b)
    yhat_t = s_t . w_out + b_out

These helpers work on whole batches of sequences at once (shape [B, T]); Spark calls
them inside Arrow-batched tasks. Float64 throughout.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np

PARAMS = ("w_in", "b", "w_out", "w_rec", "b_out")


@dataclass(frozen=True)
class Forecaster:
    """Weights and feature settings of one saved forecaster."""

    w_in: np.ndarray
    w_rec: np.ndarray
    b: np.ndarray
    w_out: np.ndarray
    b_out: float
    length: int = 100
    horizon: int = 1
    channels: tuple[str, ...] = ()
    gate: str | None = None
    model_id: int | None = None
    model_name: str | None = None
    step: int = 0
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def hidden(self) -> int:
        return int(self.w_in.shape[0])

    def flat(self) -> np.ndarray:
        """All weights as one vector, in :data:`PARAMS` order, ``w_rec`` row by row."""
        return np.concatenate([self.w_in, self.b, self.w_out, self.w_rec.ravel(), [self.b_out]])

    def with_flat(self, theta: np.ndarray, step: int | None = None) -> "Forecaster":
        h = self.hidden
        w_in, b, w_out = theta[:h], theta[h : 2 * h], theta[2 * h : 3 * h]
        w_rec = theta[3 * h : 3 * h + h * h].reshape(h, h)
        b_out = float(theta[3 * h + h * h])
        return replace(
            self, w_in=w_in.copy(), b=b.copy(), w_out=w_out.copy(), w_rec=w_rec.copy(), b_out=b_out,
            step=self.step if step is None else step,
        )

    def param_index(self) -> list[tuple[str, int, int]]:
        """(param, i, j) of each position of :meth:`flat`."""
        h = self.hidden
        out = [("w_in", i, 0) for i in range(h)]
        out += [("b", i, 0) for i in range(h)]
        out += [("w_out", i, 0) for i in range(h)]
        out += [("w_rec", i, j) for i in range(h) for j in range(h)]
        out.append(("b_out", 0, 0))
        return out


def _as_matrix(x) -> np.ndarray:
    a = np.asarray(x, dtype=np.float64)
    return a.reshape(1, -1) if a.ndim == 1 else a


def predict(model: Forecaster, x) -> np.ndarray:
    """Output after each step for every sequence: [B, T] -> [B, T], from a zero state."""
    x = _as_matrix(x)
    batch, steps = x.shape
    s = np.zeros((batch, model.hidden))
    out = np.empty((batch, steps))
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(steps):
            s = np.maximum(0.0, x[:, t : t + 1] * model.w_in + s @ model.w_rec + model.b)
            out[:, t] = s @ model.w_out + model.b_out
    return out


def forecast(model: Forecaster, x) -> np.ndarray:
    """Output after the last step of each sequence: [B, T] -> [B]."""
    x = _as_matrix(x)
    batch, steps = x.shape
    s = np.zeros((batch, model.hidden))
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(steps):
            s = np.maximum(0.0, x[:, t : t + 1] * model.w_in + s @ model.w_rec + model.b)
        return s @ model.w_out + model.b_out


# Upper bound on the hidden states kept for backpropagation at once (batch x steps x H
# doubles, twice): 4 M cells is about 64 MB per task.
MAX_BACKPROP_CELLS = 4_000_000


def loss_and_gradient(model: Forecaster, x, y, max_cells: int = MAX_BACKPROP_CELLS) -> tuple[float, np.ndarray]:
    """Summed squared error over all sequences and steps, and its gradient with respect to
    :meth:`Forecaster.flat`, by backpropagation through time. The slope of max(0, z) at
    z = 0 is taken as 0. Sequences are processed in chunks so that the stored states
    stay under ``max_cells`` values whatever the batch size."""
    x, y = _as_matrix(x), _as_matrix(y)
    batch, steps = x.shape
    rows = max(1, max_cells // max(1, steps * model.hidden))
    if batch > rows:
        loss, grad = 0.0, np.zeros(len(model.flat()))
        for start in range(0, batch, rows):
            l, g = _loss_and_gradient(model, x[start : start + rows], y[start : start + rows])
            loss += l
            grad += g
        return loss, grad
    return _loss_and_gradient(model, x, y)


def _loss_and_gradient(model: Forecaster, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    batch, steps = x.shape
    h = model.hidden
    states = np.zeros((steps + 1, batch, h))
    pre = np.empty((steps, batch, h))
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(steps):
            pre[t] = x[:, t : t + 1] * model.w_in + states[t] @ model.w_rec + model.b
            states[t + 1] = np.maximum(0.0, pre[t])
        yhat = states[1:] @ model.w_out + model.b_out  # [T, B]
        err = yhat - y.T
        loss = float(np.sum(err * err))
        d_out = 2.0 * err  # [T, B]
        g_w_in = np.zeros(h)
        g_b = np.zeros(h)
        g_w_rec = np.zeros((h, h))
        g_w_out = np.einsum("tb,tbh->h", d_out, states[1:])
        g_b_out = float(d_out.sum())
        d_next = np.zeros((batch, h))  # gradient flowing into s_t from step t+1
        for t in range(steps - 1, -1, -1):
            d_state = d_out[t][:, None] * model.w_out + d_next
            d_pre = d_state * (pre[t] > 0.0)
            g_w_in += d_pre.T @ x[:, t]
            g_b += d_pre.sum(axis=0)
            g_w_rec += states[t].T @ d_pre
            d_next = d_pre @ model.w_rec.T
    grad = np.concatenate([g_w_in, g_b, g_w_out, g_w_rec.ravel(), [g_b_out]])
    return loss, grad


@dataclass
class AdamState:
    """Moments of bias-corrected Adam (Kingma and Ba, 2015)."""

    m: np.ndarray
    v: np.ndarray
    t: int = 0


def adam_step(theta: np.ndarray, grad: np.ndarray, state: AdamState, rate: float = 0.001,
              beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8) -> np.ndarray:
    """One Adam update; returns the new weights and advances ``state``."""
    state.t += 1
    state.m = beta1 * state.m + (1.0 - beta1) * grad
    state.v = beta2 * state.v + (1.0 - beta2) * grad * grad
    m_hat = state.m / (1.0 - beta1**state.t)
    v_hat = state.v / (1.0 - beta2**state.t)
    return theta - rate * m_hat / (np.sqrt(v_hat) + eps)


def glorot_uniform(rng: np.random.Generator, fan_in: int, fan_out: int, shape) -> np.ndarray:
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=shape)


def initial_forecaster(hidden: int, length: int, seed: int = 0, **settings) -> Forecaster:
    """Seeded uniform (Glorot) weights and zero biases."""
    rng = np.random.default_rng(seed)
    return Forecaster(
        w_in=glorot_uniform(rng, 1 + hidden, hidden, (hidden,)),
        w_rec=glorot_uniform(rng, 2 * hidden, hidden, (hidden, hidden)),
        b=np.zeros(hidden),
        w_out=glorot_uniform(rng, hidden, 1, (hidden,)),
        b_out=0.0,
        length=length,
        **settings,
    )
