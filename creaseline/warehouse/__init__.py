"""The star schema, its reports, the team history and the serving copy."""
