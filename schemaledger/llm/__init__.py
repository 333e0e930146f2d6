"""Text preparation for language model training: cleaning, deduplication, search and packing.

| Module | What it does |
| --- | --- |
| `html_text` | Extracts the main text of web pages using text-to-tag ratios |
| `quality` | Selects high-quality documents using importance resampling |
| `line_runs` | Deduplicates repeated line sequences using a suffix array |
| `chosen_path` | Detects near duplicates using a Jaccard similarity join on word shingles |
| `decontamination` | Finds and removes benchmark passages using FM-indexes |
| `personal_data` | Detects PII spans using weak supervision |
| `secret_scan` | Detects keys and passwords using patterns and randomness tests |
| `neighbours` | Runs maximum inner product search using multi-probe hashing |
| `token_matrices` | Packs token ids into fixed-width rows using best-fit decreasing |
| `length_buckets` | Splits token ids into sequences with power-of-two lengths |

Operators take and return DataFrames, and `queries` applies them to a data directory. Multi-pass
operators store their intermediate tables in `spark.checkpoint.dir`.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
