"""Shop order ETL from the source table and delivered files to the warehouse and its reports."""
