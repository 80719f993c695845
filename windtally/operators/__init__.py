"""DataFrame-to-DataFrame operators of the rollup: windows, revisions, entry binding, results and audits."""
