SELECT page_id, row_no, cells FROM listing_cells
