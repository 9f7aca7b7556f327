"""Reports on the sports star schema: medals, careers, body measurements and entity resolution."""
