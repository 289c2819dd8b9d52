"""DataFrame-to-DataFrame operators: keyed merges, work lists, transcripts, frames, vectors."""
