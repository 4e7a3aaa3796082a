"""Small hand-labelled pages from which the main-text model learns.

``data-main="1"`` marks an element as main text and ``data-main="0"`` as not;
elements below it inherit the mark. Unmarked elements are not main text. The
pages are invented for training; ``{T}`` stands for a sentence, ``{L}`` for a link.
"""

_SENTENCE = "The committee met on Tuesday and agreed on the plan for the coming year, as the report explains in detail. "
_LINK = '<a href="/x">More here</a> '

_PAGES = """
<body><header class="site-header masthead"><div class="logo">Daily</div><nav class="menu main-nav"><ul><li>{L}</li><li>{L}</li><li>{L}</li></ul></nav></header>
<div class="cookie consent notice banner" role="dialog"><p>We use cookies. {L}</p></div><main data-main="1"><article><h1>Plan agreed</h1><p>{T}{T}</p><p>{T}{T}{T}</p><h2>Details</h2><p>{T} {L} {T}</p><blockquote>{T}</blockquote>
<aside class="related promo" data-main="0"><h3>Related</h3><ul><li>{L}</li><li>{L}</li></ul></aside><p>{T}{T}</p><ul><li>{T}</li><li>{T}</li></ul></article></main>
<section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>{T}</p></div><div class="comment"><p>{T}{T}</p></div><form class="reply"><label>Name</label><textarea></textarea></form></section>
<footer class="footer"><p>Copyright. All rights reserved. {L} {L}</p></footer></body>
=====
<body><nav><ul><li>{L}</li><li>{L}</li><li>{L}</li><li>{L}</li></ul></nav><div class="ad">{T}</div><article data-main="1"><h1>Short title</h1><p>{T}{T}{T}{T}</p><p>{T}</p><p>Yes.</p></article><footer>Copyright example. {T}</footer></body>
=====
<body><div id="header" class="header top"><div class="search"><form><input></form></div><div class="navigation navbar"><ul><li>{L}</li><li>{L}</li></ul></div></div>
<div id="wrapper" class="container"><div id="content" class="post entry-content" data-main="1"><h1>A walk</h1><p>{T}{T}{T}</p><div>{T}{T}</div><table><tr><td>Year</td><td>Total</td></tr><tr><td>{T}</td><td>12</td></tr></table><p>{T}{T}</p>
<div class="share social" data-main="0">{L} {L} {L}</div></div><div id="sidebar" class="sidebar widget"><div class="widget"><h3>Popular</h3><ul><li>{L}</li><li>{L}</li></ul></div><div class="advert sponsored"><p>{T}</p></div></div></div>
<div id="footer" class="footer bottom"><p>Terms {L} Privacy {L}</p></div></body>
=====
<body><header><h2>The Paper</h2><nav>{L} {L} {L}</nav></header><div class="newsletter subscribe signup popup"><form><p>{T}</p><button>Sign up</button></form></div><section class="story article-body" data-main="1"><h1>Story</h1><p>{T}</p><p>{T}{T}</p><figure><figcaption>{T}</figcaption></figure><pre>x = 1</pre><p>{T}{T}{T}</p></section>
<div class="comments discussion" id="respond"><ol><li><p>{T}{T}</p></li><li><p>{T}</p></li></ol></div><aside><p>{T}</p><p>{L}</p></aside><footer><div>{T}</div><div>{L} {L}</div></footer></body>
=====
<body><div class="breadcrumb">{L} {L} {L}</div><div class="alert warning notice">{T}</div><main id="main" role="main" data-main="1"><h1>Guide</h1><p>{T}{T}</p><ol><li>{T}</li><li>{T}{T}</li></ol><h3>Next</h3><p>{T}</p></main><aside class="sidebar"><p>{T}{T}</p></aside><div class="ads banner">{T}</div><footer><p>{T}</p></footer></body>
=====
<body><nav><ul><li>{L}</li><li>{L}</li></ul></nav><div class="ad">{T}</div><article data-main="1"><h1>Brief</h1><p>Only a line.</p></article><footer>Copyright. {T}</footer></body>
=====
<body><nav>{L}{L}</nav><article data-main="1"><h1>News in brief</h1><p>It rained.</p><p>{T}</p></article><div class="comments"><p>{T}{T}</p><p>{T}</p><p>Nice.</p></div><footer>{L}</footer></body>
=====
<body><p data-main="1">{T}{T}{T}</p><p data-main="1">{T}</p><div data-main="1">{T}{T}</div></body>
=====
<body><h1 data-main="1">Heading</h1><div class="text" data-main="1"><p>{T}{T}</p><p>{T}{T}{T}</p></div><div class="menu">{L} {L} {L} {L}</div><form class="login"><p>{T}</p></form></body>
"""

PAGES = [page.replace("{T}", _SENTENCE).replace("{L}", _LINK) for page in _PAGES.split("=====")]
