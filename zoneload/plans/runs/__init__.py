"""The end-to-end pipeline from raw inputs to reports, in resumable stages."""
