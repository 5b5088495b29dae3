"""DataFrame -> DataFrame operators: parsing, alarm extraction, episodes,
update logs and reports."""
