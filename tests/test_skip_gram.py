import tracemalloc

import numpy as np
import pyarrow as pa

from faultsift.operators import arrays
from faultsift.operators.skip_gram import SkipGramSettings, _TrainingStep


def test_training_step_peak_memory_per_token_is_bounded():
    rng = np.random.default_rng(0)
    terms = pa.array([f"w{n:02}" for n in range(50)])
    token_ids = rng.integers(50, size=200_000)
    text_ids = np.arange(4000)
    tokens = arrays.pack_lists(np.arange(4001) * 50, terms.take(token_ids))
    texts = pa.table(
        {
            "tokens": tokens,
            "draw": text_ids,
            "copies": text_ids * 0 + 1,
            "chunk": text_ids * 0,
        }
    )
    model = pa.table(
        {"term": terms, "weights": arrays.pack_matrix(rng.random((50, 4)))}
    )
    tracemalloc.start()
    trained = _TrainingStep(SkipGramSettings(size=2), 0, 1).train(texts, model)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert trained["uses"].to_pylist() == np.bincount(token_ids).tolist()
    assert peak_bytes < 32 * len(token_ids)
