"""Composite jobs: the batch report, the privacy releases, the similarity report and the dashboard."""
