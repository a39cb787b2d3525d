"""A small network that classifies bags of instances by gated attention (Ilse, Tomczak and Welling, 2018)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.linear import sigmoid
from tillhouse.llm.text_arrays import (
    offsets_to_segment_ids,
    lengths_to_offsets,
    expand_ranges,
    sum_segments,
)

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class Bags:
    """Bag ``i`` holds the rows of ``instances`` from ``bounds[i]`` to ``bounds[i + 1]``, at least one."""

    instances: np.ndarray
    bounds: np.ndarray

    def united(self, bags: np.ndarray) -> Bags:
        """One bag for each row of bag numbers, holding all their instances. The number -1 adds nothing."""
        starts = self.bounds[np.maximum(bags, 0)]
        ends = self.bounds[bags + 1]
        return Bags(
            self.instances[expand_ranges(starts.ravel(), ends.ravel())],
            lengths_to_offsets((ends - starts).sum(axis=1)),
        )


class Evaluation:
    """One pass over some bags: each instance's ``attention``, and each bag's ``probability`` of label 1."""

    def __init__(self, parameters: Parameters, bags: Bags) -> None:
        self._parameters = parameters
        self._owners = offsets_to_segment_ids(bags.bounds)
        self._inputs = bags.instances.astype(np.float32, copy=False)
        self._encoded = np.tanh(
            self._inputs @ parameters["encoder"] + parameters["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ parameters["content"])
        self._gate = sigmoid(self._encoded @ parameters["gate"])
        relevance = ((self._content * self._gate) @ parameters["relevance"]).astype(
            np.float64
        )
        odds = np.exp(
            relevance - np.maximum.reduceat(relevance, bags.bounds[:-1])[self._owners]
        )
        self.attention = odds / sum_segments(odds, bags.bounds)[self._owners]
        self._pooled = sum_segments(
            self.attention[:, None] * self._encoded, bags.bounds
        )
        self.probability = sigmoid(
            self._pooled @ parameters["output"] + parameters["output_bias"]
        )

    def gradients(self, targets: np.ndarray, weights: np.ndarray) -> Parameters:
        """The gradient of the weighted log loss with respect to each parameter."""
        parameters = self._parameters
        encoded = self._encoded
        content = self._content
        gate = self._gate
        of_logit = weights * (self.probability - targets)
        of_instance = of_logit[self._owners] * self.attention
        of_relevance = of_instance * (
            (encoded - self._pooled[self._owners]) @ parameters["output"]
        )
        of_product = np.outer(of_relevance, parameters["relevance"])
        of_content = of_product * gate * (1 - content * content)
        of_gate = of_product * content * gate * (1 - gate)
        through_attention = (
            of_content @ parameters["content"].T + of_gate @ parameters["gate"].T
        )
        of_encoder = (
            np.outer(of_instance, parameters["output"]) + through_attention
        ) * (1 - encoded * encoded)
        return {
            "encoder": self._inputs.T @ of_encoder.astype(np.float32),
            "encoder_bias": of_encoder.sum(axis=0),
            "content": encoded.T @ of_content,
            "gate": encoded.T @ of_gate,
            "relevance": of_relevance @ (content * gate),
            "output": of_logit @ self._pooled,
            "output_bias": of_logit.sum(keepdims=True),
        }


@dataclass(frozen=True)
class TrainingConfig:
    """The network's widths, and the settings of Adam with decoupled weight decay.

    Adding instances from a bag with label 1 is taken to leave any bag's label as it is. Doing that to
    a ``diluted_share`` of the training bags teaches the attention to seek out what makes a label 0.
    """

    encoding_width: int = 32
    attention_width: int = 16
    steps: int = 800
    bags_per_step: int = 32
    rate: float = 0.01
    decay: float = 0.05
    diluted_share: float = 0.25
    seed: int = 0

    def fit(self, bags: Bags, targets: np.ndarray, weights: np.ndarray) -> Parameters:
        """Learn from labels of whole bags. Without any bags, the network gives 0.5 for everything."""
        random = np.random.default_rng(self.seed)
        parameters = self._initial(bags.instances.shape[1], random)
        means = {name: np.zeros_like(value) for name, value in parameters.items()}
        squares = {name: np.zeros_like(value) for name, value in parameters.items()}
        for step in range(1, self.steps + 1 if len(targets) else 0):
            batch, others = random.integers(len(targets), size=(2, self.bags_per_step))
            is_diluted = (targets[others] == 1) & (
                random.random(len(batch)) * targets.mean() < self.diluted_share
            )
            evaluation = Evaluation(
                parameters,
                bags.united(np.column_stack([batch, np.where(is_diluted, others, -1)])),
            )
            shares = weights[batch] / weights[batch].sum()
            rate = self.rate * (1 - (step - 1) / self.steps)
            for name, gradient in evaluation.gradients(targets[batch], shares).items():
                means[name] += 0.1 * (gradient - means[name])
                squares[name] += 0.001 * (gradient * gradient - squares[name])
                direction = (
                    means[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(squares[name] / (1 - 0.999**step)) + 1e-6)
                )
                parameters[name] -= rate * (direction + self.decay * parameters[name])
        return parameters

    def _initial(self, inputs: int, random: np.random.Generator) -> Parameters:
        def drawn(*shape: int) -> np.ndarray:
            return random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return {
            "encoder": drawn(inputs, self.encoding_width),
            "encoder_bias": np.zeros(self.encoding_width, np.float32),
            "content": drawn(self.encoding_width, self.attention_width),
            "gate": drawn(self.encoding_width, self.attention_width),
            "relevance": drawn(self.attention_width),
            "output": np.zeros(self.encoding_width, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }
