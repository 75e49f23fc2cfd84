"""Operators that prepare a text corpus for language model training.

They take DataFrames with the standard corpus columns: `doc_id`, `text` and `lang` for documents,
and `page_id`, `url` and `html` for web pages. The rest of tagferry does not depend on them.

- Ingestion: `url_filter`, `warc_writer`, `warc_reader`, `html_extraction`
- Filtering: `language`, `quality`, `periodic_runs`, `licenses`, `near_duplicates`,
  `decontamination`
- Post-processing: `pii`, `chat`, `packing`, `vector_codes`

`queries` applies each operator to a directory of tables.
"""
