"""DataFrame -> DataFrame building blocks: joins, row changes, ranking, sampling and sketches."""
