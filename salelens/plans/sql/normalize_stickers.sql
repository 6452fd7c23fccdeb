-- Each sticker of each loaded sale.
-- uses: flat_sales
SELECT response_id, pos, unnest(range(len(stickers)))::INT AS place, unnest(stickers, recursive := true) FROM flat_sales
