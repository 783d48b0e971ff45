"""Count a document's subword tokens without tokenising it word by word.

Each task gathers the distinct words of its texts. New ones go through one forward
recursion over their trie; the token count at each word's end is kept and summed per
document. Nothing is shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillspark.llm.unigram import START, best_segmentation, forward_over_trie, load_vocabulary

KNOWN_WORDS = 500_000
BATCH_CHARS = 4_000_000


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every text under the most likely segmentation of each word.

    Words end at ASCII blanks and keep their case. NULL and blank texts have 0 of both. Rows are counted one by
    one, repeated ids included. A task forgets its words when it knows more than ``KNOWN_WORDS``; they are
    then computed again, so the counts do not depend on it.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def count(batches):
        step, start = best_segmentation(vocabulary.value), START.encode()
        known: dict[bytes, int] = {}
        for pdf in batches:
            ids, texts = pdf["doc_id"], [(t or "").encode("utf-8", "surrogatepass") for t in pdf["text"]]
            low = 0
            while low < len(texts):  # a few MB at a time, so that long texts do not add up
                high, size = low, 0
                while high < len(texts) and (high == low or size + len(texts[high]) <= BATCH_CHARS):
                    size, high = size + len(texts[high]), high + 1
                words = [t.split() for t in texts[low:high]]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = set().union(*words).difference(known)
                for word, states in forward_over_trie((start + w for w in new), (0.0, 0, 0), step):
                    known[word[len(start):]] = states[-1][1]
                yield pd.DataFrame({"doc_id": ids[low:high].array, "n_words": [len(w) for w in words],
                                    "n_tokens": [sum(map(known.__getitem__, w)) for w in words]})
                low = high

    return docs.select("doc_id", F.col("text")).mapInPandas(count, "doc_id long, n_words long, n_tokens long")
