"""KPIs, reporting views, the date dimension and the star schema."""
