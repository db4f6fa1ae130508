import pytest

from buycast.learning.training_set import task_count


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [
        (0, 2),
        (80_000, 5),
        (12_000_000, 12),
        (12_000_001, 24),
        (16_000_000, 24),
        (85_000_000, 96),
    ],
)
def test_task_count_is_multiple_of_core_count_for_large_inputs(n_rows, expected):
    assert task_count(n_rows, cores=12) == expected
