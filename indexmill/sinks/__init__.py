"""Writers for landed files, review reports and the warehouse."""
