"""Plans: compositions of operators, named reports over a data-set folder, and file-to-file jobs."""
