"""inboxlake: email-marketing data as typed, analysis-ready Spark tables.

Raw JSON sync records become eight content-keyed model tables, kept current by
incremental refreshes and streams, with reports over campaigns, subscribers,
lists and the extraction job itself.
"""

__version__ = "0.1.0"
