import numpy as np
import pytest

from buycast.learning import newton
from buycast.learning.blocks import Block
from buycast.learning.kernels import Comparison, KernelFeatures, Landmarks
from buycast.learning.layout import FeatureLayout

LAYOUT = FeatureLayout(6, 6, (20, 3))
KERNELS = ("poly", "rbf", "sigmoid")


def generate_random_features(n_rows):
    rng = np.random.default_rng(n_rows)
    levels = [rng.integers(-1, count, n_rows) for count in LAYOUT.level_counts]
    return np.vstack([rng.normal(size=(6, n_rows)), *levels])


@pytest.mark.parametrize("kernel", KERNELS)
@pytest.mark.parametrize("outlier", [1, 500])
def test_shared_comparison_matches_direct_kernel_evaluation(kernel, outlier):
    values = generate_random_features(90)
    actual = np.empty((16, 90))
    values[0, [0, 1, 50]] = outlier, -outlier, outlier
    landmarks = Landmarks(kernel, np.zeros(6), np.ones(6), values[:, :16])
    Comparison(landmarks, values, LAYOUT).write(kernel, actual)
    np.testing.assert_allclose(
        actual, landmarks.similarity(values, LAYOUT), 1e-9, 1e-14
    )


@pytest.mark.parametrize(
    "distance", [1, 1e-3], ids=["distinct landmarks", "two nearly equal"]
)
def test_kernels_share_one_comparison_and_match_rowwise_sums(distance, monkeypatch):
    values = generate_random_features(300)
    landmark_values = generate_random_features(16)
    comparison_calls = []
    landmark_values[:, 1] = landmark_values[:, 0] + distance * (np.arange(8) < 6)
    block = Block(
        values, (values[0] > 0).astype(np.uint8), np.arange(300) % 4, None, {}
    )
    monkeypatch.setattr(
        newton,
        "Comparison",
        lambda *args: comparison_calls.append(1) or Comparison(*args),
    )
    kernel_landmarks = [
        Landmarks(kernel, np.zeros(6), np.ones(6), landmark_values)
        for kernel in KERNELS
    ]
    losses = [
        newton.Loss(KernelFeatures.on(landmarks, LAYOUT), 1, (1, 2), True)
        for landmarks in kernel_landmarks
    ]
    assert losses[1].basis.can_whiten_sums == (distance == 1)

    def evaluate_losses(evaluate_fn):
        coroutines = [
            evaluate_fn(loss, np.full(loss.basis.n_features + 1, weight), 0.5)
            for weight in (0.1, -0.3)
            for loss in losses
        ]
        requests = [next(coroutine) for coroutine in coroutines]
        sums = [np.zeros(request.size) for request in requests]
        newton.measure_losses(block, requests, sums)
        for coroutine, request_sums in zip(coroutines, sums, strict=True):
            with pytest.raises(StopIteration) as exc_info:
                coroutine.send(request_sums)
            yield exc_info.value.value

    results = list(evaluate_losses(newton._evaluate_loss))
    assert len(comparison_calls) == 1
    for actual, expected in zip(
        results, evaluate_losses(newton._sum_over_rows), strict=True
    ):
        for actual_field, expected_field in zip(actual, expected, strict=True):
            np.testing.assert_allclose(actual_field, expected_field, 1e-7, 1e-7)
