"""DataFrame operators: rating aggregates and the catalogue, metadata cleaning
and reports, record flattening, HTML selectors and page fields, and the
vocabularies, split and classifiers of the models."""
