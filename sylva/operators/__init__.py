"""DataFrame-to-DataFrame operators of the learner, scorer and reports."""
