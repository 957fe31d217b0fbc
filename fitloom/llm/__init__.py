"""Text preprocessing for language models: filtering, deduplication, mixing, scoring, formatting and output.

Columns are resolved by name. Input tables may have extra columns, even ones that share a name with an output column:

* documents: ``doc_id bigint, text string``
* labels: ``doc_id bigint, quality int``
* embeddings: ``vec_id bigint, embedding array<float>`` or ``array<double>``
* turns: ``conv_id bigint, turn bigint, role string, text string``
* preferences: ``pair_id``, and ``chosen`` and ``rejected`` as ``array<struct<role: string, text: string>>``

Nothing else in the library depends on this package. It requires ``regex``, ``tokenizers`` and ``xxhash`` on both the
driver and the executors.
"""
