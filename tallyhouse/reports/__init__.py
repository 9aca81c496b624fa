"""Management reporting: SQL reports, KPIs, chart datasets and review packs."""
