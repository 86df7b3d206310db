"""Text corpus preparation for LLM training: filtering, deduplication, scoring, tokenization and archiving.

Operators take a DataFrame with an integer `doc_id` and a `text` column (or `page_id`, `url` and `html`). Unless
documented otherwise, all operators handle these edge cases the same way:

* null text is treated as empty, and long text is never truncated;
* null ids are passed through, and duplicate rows produce duplicate results;
* extra columns are ignored regardless of name, and filters pass them through unchanged;
* empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
