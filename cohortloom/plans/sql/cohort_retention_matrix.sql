-- uses: retention_cells
FROM retention_cells
