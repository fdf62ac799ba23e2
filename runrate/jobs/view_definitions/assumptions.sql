SELECT {gross_margin} AS gross_margin
