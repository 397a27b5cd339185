"""DataFrame -> DataFrame building blocks: normalize, filter, score, rank, boards, directory, audit."""
