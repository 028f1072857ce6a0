"""Prepare a text corpus for training a language model.

| Module | Purpose |
| --- | --- |
| `html_extraction` | Extract the main text from web pages |
| `url_filter` | Allow or block URLs using rules and a character-level language model |
| `language_id` | Identify the language of a text |
| `toxicity` | Estimate the probability that a text is toxic |
| `quality` | Filter low-quality text with interpretable rules learned from labels |
| `near_duplicates` | Cluster exact and near duplicates |
| `vector_search` | Run exact nearest-neighbour search over embeddings |
| `byte_bpe` | Encode text to token IDs and decode it back |
| `token_counts` | Update token counts incrementally as documents change |
| `packing` | Pack training sequences to reduce padding |

Operators read only the columns listed in their docstrings and ignore all others, regardless of
name. IDs are integers. Nothing else in the library imports this package.
"""
