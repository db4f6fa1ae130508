import pickle

import numpy as np
import pyarrow as pa
import pytest

from buycast.learning import blocks


@pytest.mark.parametrize(
    ("block_rows", "sizes"), [(250, [250, 250, 100]), (40, [40] * 15)]
)
def test_pack_encodes_one_batch_at_a_time(block_rows, sizes):
    row_ids, batch_sizes = np.arange(600), []
    columns = [row_ids % 2, row_ids, row_ids, row_ids % 7 / 1, row_ids % 200 / 1]
    batches = pa.table(columns, names=list("abcde")).to_batches(100)

    def encode(values):
        batch_sizes.append(values.shape[1])
        return values.astype(np.uint8)

    packed = [
        pickle.loads(batch[0][0].as_py())
        for batch in blocks._pack(block_rows, encode, batches)
    ]
    assert batch_sizes == [100] * 6 and [len(block.label) for block in packed] == sizes
    actual = np.hstack(
        [
            np.vstack([block.label, block.subsets, block.lot, block.values])
            for block in packed
        ]
    )
    assert (actual == columns).all()
