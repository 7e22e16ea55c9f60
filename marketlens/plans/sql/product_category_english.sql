-- Each product's category in English, or else in the source language, with letter runs capitalised.
SELECT product_id, product_category_name,
       array_to_string(list_transform(
           regexp_extract_all(
               replace(coalesce(product_category_name_english, product_category_name), '_', ' '), '\pL+|\PL+'),
           lambda run: upper(run[1]) || lower(run[2:])
       ), '') AS product_category,
       product_category_name_english IS NOT NULL AS translated
FROM products
LEFT JOIN category_translation USING (product_category_name)
