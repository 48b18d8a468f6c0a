"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

The model encodes each instance in a bag, pools the encodings with gated attention, and classifies the pooled vector.
Only bags have labels, so the attention learns which instances determine the label without instance-level supervision.
"""

from typing import NamedTuple

import numpy as np

from waveloom.llm.arrays import lengths_to_offsets, concat_ranges

_ENCODING_WIDTH, _ATTENTION_WIDTH = 24, 12
_STEPS = 1200
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4


class NetworkParams(NamedTuple):
    """Network weights, or per-weight values such as gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    classifier_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass outputs. Fields through ``attention`` (sums to 1 per bag) are per instance; the rest are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def forward(
    params: NetworkParams, instances: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on the concatenated instances of a batch of bags. Every bag must be non-empty."""
    bag_starts = lengths_to_offsets(bag_sizes)[:-1]
    encoded = np.tanh(instances @ params.encoder + params.encoder_bias)
    content = np.tanh(encoded @ params.content)
    gate = _sigmoid(encoded @ params.gate)
    logits = (content * gate) @ params.attention
    attention = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, bag_starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    probability = _sigmoid(pooled @ params.classifier + params.classifier_bias)
    return Activations(encoded, content, gate, attention, pooled, probability)


def compute_gradient(
    params: NetworkParams,
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
) -> NetworkParams:
    """Compute the gradient of the mean bag-level cross-entropy loss."""
    encoded, content, gate, attention, pooled, probability = forward(
        params, instances, bag_sizes
    )
    d_logit = (probability - labels) / len(labels)
    d_pooled = np.repeat(np.outer(d_logit, params.classifier), bag_sizes, axis=0)
    d_attention_logit = attention * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) * d_pooled
    ).sum(axis=1)
    d_gated = np.outer(d_attention_logit, params.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ params.content.T
        + d_gate @ params.gate.T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return NetworkParams(
        encoder=instances.T @ d_preactivation,
        encoder_bias=d_preactivation.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=(content * gate).T @ d_attention_logit,
        classifier=pooled.T @ d_logit,
        classifier_bias=d_logit.sum(keepdims=True),
    )


def train(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> NetworkParams:
    """Train with Adam on mini-batches of bags. With no training bags, the model predicts 0.5 for every bag."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    params = NetworkParams(
        encoder=init_weights(instances.shape[1], _ENCODING_WIDTH),
        encoder_bias=np.zeros(_ENCODING_WIDTH),
        content=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        gate=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        attention=init_weights(_ATTENTION_WIDTH),
        classifier=np.zeros(_ENCODING_WIDTH),
        classifier_bias=np.zeros(1),
    )
    bag_starts = lengths_to_offsets(bag_sizes)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if len(bag_sizes) else 0):
        batch = rng.choice(
            len(bag_sizes), min(len(bag_sizes), _BAGS_PER_STEP), replace=False
        )
        grads = compute_gradient(
            params,
            instances[concat_ranges(bag_starts[batch], bag_sizes[batch])],
            bag_sizes[batch],
            labels[batch],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (_STEPS + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            grad += _WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params
