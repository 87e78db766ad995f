import tracemalloc

import numpy as np
import pyarrow as pa

from faultsift.operators import arrays


def test_map_slices_bounds_peak_memory_for_large_batch():
    def get_first_bytes(texts):
        byte_values = arrays.unpack_binary_with_offsets(
            texts.cast(pa.binary()), np.uint8
        )[1].astype(np.int64)
        return pa.array(byte_values[::200].copy())

    texts = pa.array([letter * 200 for letter in "ab" * 10_000])
    expected = get_first_bytes(texts)
    tracemalloc.start()
    actual = arrays.map_slices(get_first_bytes, texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual == expected and peak_bytes < texts.nbytes
