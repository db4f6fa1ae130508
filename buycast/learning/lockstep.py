"""Lockstep training of multiple models, so that they share passes over the data."""

from collections.abc import Callable, Generator, Iterator, Sequence
from typing import Any

import numpy as np

MAX_SUMS_PER_PASS = 2**22

# A generator that yields aggregation requests, receives their sums and returns the fitted result.
type Training[T] = Generator[Any, np.ndarray, T]
type Answer = Callable[[list], list[np.ndarray]]


def train_in_lockstep[T](trainers: Sequence[Training[T]], answer: Answer) -> list[T]:
    """Advance all trainers one request at a time and return their results in input order."""
    results = {}
    active = trainers
    responses = [None] * len(trainers)
    while active:
        requests = {}
        for trainer, response in zip(active, responses, strict=True):
            try:
                requests[trainer] = trainer.send(response)
            except StopIteration as stop:
                results[trainer] = stop.value
        active = list(requests)
        responses = _answer_in_batches(list(requests.values()), answer)
    return [results[trainer] for trainer in trainers]


def _answer_in_batches(requests: list, answer: Answer) -> Iterator[np.ndarray]:
    while requests:
        cumulative_sizes = np.cumsum([request.size for request in requests])
        batch_size = max(np.searchsorted(cumulative_sizes, MAX_SUMS_PER_PASS), 1)
        yield from answer(requests[:batch_size])
        requests = requests[batch_size:]
