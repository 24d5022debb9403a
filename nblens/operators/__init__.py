"""DataFrame-to-DataFrame operators over the notebook corpus."""
