"""Table-to-table transformations: log reports, word counts, item and user CF."""
