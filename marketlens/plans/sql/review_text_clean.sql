-- Scored comments reduced to their lower-case content words.
SELECT review_id, order_id, review_score,
       array_to_string(list_filter(
           regexp_extract_all(lower(replace(review_comment_message, 'İ', 'i ')), '[a-záàâãéèêíïóôõöúçñ]+'),
           lambda word: length(word) >= 3 AND word NOT IN (
               'que', 'para', 'com', 'não', 'uma', 'por', 'mais', 'como', 'mas', 'foi', 'tem', 'quando', 'está',
               'também', 'pelo', 'até', 'isso', 'sem', 'mesmo', 'nem', 'meu', 'minha', 'estou', 'você', 'produto',
               'compra', 'loja', 'recebi', 'ainda', 'ja', 'nao', 'muito', 'fazer', 'onde', 'porque', 'pra')
       ), ' ') AS clean_text
FROM order_reviews
WHERE review_score IS NOT NULL AND order_id IN (SELECT order_id FROM market_orders) AND length(clean_text) > 5
